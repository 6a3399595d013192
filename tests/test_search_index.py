"""Tests for the bulk indexing sink, using a fake file-backed search engine."""

import json
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from chartrhyme.sources.search_index import SearchIndex
from tests.support import create_df

SCHEMA = "batch_start timestamp_ntz, symb string, name string, rt_date string"
ROWS = [
    (datetime(2024, 1, 2, 9), "A", name, str(i))
    for i, name in enumerate([None, "a\nb", "가"])
]


def fake_search_engine(folder, first_status):
    """Build a sink whose backend returns `first_status` once per document, then accepts it."""

    def post(url, body, headers):
        assert url == "http://search.invalid/_bulk" and body.endswith(b"\n")
        lines, items = body.splitlines(), []
        for action, document in zip(lines[::2], lines[1::2]):
            metadata = json.loads(action)["index"]
            path = folder / f"{metadata['_index']}-{metadata['_id']}"
            if path.exists():
                path.write_bytes(document)
                items.append({"index": {"status": 201}})
            else:
                path.touch()
                items.append({"index": {"status": first_status, "error": "refused"}})
        return json.dumps({"items": items}).encode()

    return SearchIndex(
        "http://search.invalid",
        "charts",
        post=post,
        documents_per_request=2,
        retry_pauses=[0],
    )


def test_throttled_writes_are_retried_and_trigger_replay_is_idempotent(spark, tmp_path):
    for _ in range(2):
        report = create_df(spark, SCHEMA, ROWS).coalesce(1)
        fake_search_engine(tmp_path, 429).publish(report, replaced=report, trigger=0)
    documents = [json.loads(path.read_bytes()) for path in tmp_path.glob("charts-*")]
    assert sorted((d["rt_date"], d["name"]) for d in documents) == [
        (r[3], r[2]) for r in ROWS
    ]


def test_rejected_document_fails_trigger(spark, tmp_path):
    with pytest.raises(PythonException, match="did not take"):
        fake_search_engine(tmp_path, 400).publish(
            create_df(spark, SCHEMA, ROWS), create_df(spark, SCHEMA, []), 0
        )


def test_revised_batch_deletes_stale_documents(spark, tmp_path):
    def post(url, body, headers):
        lines = map(json.loads, body.splitlines())
        actions = [next(iter(line.items())) for line in lines if len(line) == 1]
        for action, metadata in actions:
            (tmp_path / f"{action}-{metadata['_id']}").touch()
        return json.dumps(
            {"items": [{action: {"status": 200}} for action, _ in actions]}
        ).encode()

    sink = SearchIndex("http://search.invalid", "charts", post=post)
    sink.publish(
        create_df(spark, SCHEMA, ROWS[1:]),
        create_df(spark, SCHEMA, ROWS[:2]),
        trigger=1,
    )
    sent_actions = sorted(path.name.split("-")[0] for path in tmp_path.iterdir())
    assert sent_actions == ["delete", "index", "index"]
