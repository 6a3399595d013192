"""Test the jobs end to end on the sample tables against reference implementations."""

import hashlib
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chartrhyme.llm import jobs, statements
from tests.llm.test_decontamination import tokens
from tests.llm.test_quality import reference_metrics
from tests.llm.test_repeats import brute_force_repeats
from tests.llm.test_secrets import reference_findings
from tests.llm.test_simhash import brute_force_deduplicate
from tests.llm.test_urls import brute_force_site_verdict
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def table(data_dir, name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(small):
    return table(small, "documents", "doc_id", "text", "source")


def test_contamination_flags_documents_containing_benchmark_items(spark, small, docs):
    items = [" ".join(tokens(text)) for (text,) in table(small, "benchmark", "text")]
    expected = [
        (i, any(item in " ".join(tokens(text)) for item in items))
        for i, text, _ in docs
    ]
    assert (
        collect_sorted_rows(
            jobs.benchmark_contamination(spark, small), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_source_mix_meets_targets_within_half_the_max_document_size(spark, small):
    rows = jobs.source_mix(spark, small).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark, sample_tables):
    scores = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, sample_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, row in scores.items()
    )
    labels = table(sample_tables, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, scores[i].predicted) for i, toxic in labels if scores[i].held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * (confusion_matrix[1, 0] + confusion_matrix[0, 1])
        and confusion_matrix[1, 1] >= 10
    )


def test_token_counts(spark, small, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    counts = [
        (i, len(text.encode()), len(tokenizer.encode(text))) for i, text, _ in docs
    ]
    expected = [(*row, row[2] > 2048) for row in counts]
    assert (
        collect_sorted_rows(jobs.token_counts(spark, small).drop("n_direct"))
        == expected
    )


def test_secret_findings(spark, small, docs):
    def summarize_findings(text):
        findings = reference_findings(text)
        kind_counts = Counter(kind for _, kind, _ in findings)
        spans = ",".join(f"{kind}:{start}:{end}" for start, kind, end in findings)
        digest = hashlib.sha256(spans.encode()).hexdigest()
        return (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            spans,
        )

    assert collect_sorted_rows(jobs.secret_findings(spark, small)) == [
        (i, *summarize_findings(text)) for i, text, _ in docs
    ]


def test_repeated_passages(spark, small, docs):
    assert collect_sorted_rows(jobs.repeated_passages(spark, small)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(docs, 200)
    ]


def test_url_verdicts(spark, sample_tables):
    urls = dict(table(sample_tables, "pages", "page_id", "url"))
    verdicts = collect_sorted_rows(jobs.url_verdicts(spark, sample_tables))
    assert [row[0] for row in verdicts] == list(urls) and any(
        row[-1] for row in verdicts
    )
    for page_id, *actual, pattern in verdicts:
        *url_parts, verdict = brute_force_site_verdict(urls[page_id])
        assert actual == [*url_parts, "block" if pattern else verdict]


def test_quality_verdicts_match_base_rules_and_labels(spark, small, docs):
    verdicts = collect_sorted_rows(jobs.quality_verdicts(spark, small))
    labels = dict(table(small, "labels", "doc_id", "quality"))
    assert [row[:6] for row in verdicts] == [
        (i, *reference_metrics(text)) for i, text, _ in docs
    ]
    for doc_id, n_words, *_, n_repeat_words, base_failed, is_kept in verdicts:
        assert base_failed == (n_words < 10 or 100 * n_repeat_words > 20 * n_words)
        assert is_kept == (not base_failed and labels.get(doc_id, is_kept))


def test_simhash_groups(spark, small, docs):
    expected = [
        (i, f"{fingerprint % 2**64:016x}", component_id)
        for i, fingerprint, component_id in brute_force_deduplicate(docs)
    ]
    assert collect_sorted_rows(jobs.simhash_groups(spark, small)) == expected


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.minhash_groups, statements.MINHASH_GROUPS),
        (jobs.benchmark_search, statements.BENCHMARK_SEARCH),
        (jobs.embedding_clusters, statements.EMBEDDING_CLUSTERS),
    ],
    ids=["minhash_groups", "benchmark_search", "embedding_clusters"],
)
def test_jobs_match_reference_sql(spark, sample_tables, job, statement):
    assert_same_table(
        job(spark, sample_tables).toArrow(), run_sql(statement, sample_tables)
    )
