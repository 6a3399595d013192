"""Write report rows to a search engine compatible with the OpenSearch `_bulk` API."""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, sha2, struct, to_json

_TOO_MANY_REQUESTS = 429


def http_post(url: str, body: bytes, headers: Mapping[str, str]) -> bytes:
    """Send a POST request and return the response body."""
    request = urllib.request.Request(url, body, dict(headers))
    with urllib.request.urlopen(request, timeout=60) as response:
        return response.read()


@dataclass(frozen=True)
class SearchIndex:
    """A sink for the index `name` at `url`. Override `post` to customize or sign requests."""

    url: str
    name: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    post: Callable[[str, bytes, Mapping[str, str]], bytes] = http_post
    documents_per_request: int = 1000
    retry_pauses: Sequence[float] = (1, 4, 16)

    def publish(self, report: DataFrame, replaced: DataFrame, trigger: int) -> None:
        """Index `report` from the executors and delete documents that appear only in `replaced`.

        Document IDs are derived from the batch, symbol and live timestamp, so task and trigger
        retries are idempotent.
        """
        keys = ["batch_start", "symb", "rt_date"]
        document_id = sha2(to_json(struct(*keys)), 256)
        metadata = struct(lit(self.name).alias("_index"), document_id.alias("_id"))
        document = to_json(struct(*report.columns), {"ignoreNullFields": "false"})

        def to_ndjson(action: str, *body: Column) -> Column:
            return concat_ws(
                "\n", to_json(struct(metadata.alias(action))), *body, lit("")
            )

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), self.documents_per_request):
                    self._send(
                        batch[0].slice(start, self.documents_per_request).to_pylist()
                    )
                yield pa.record_batch({"sent": [len(batch)]})

        deletes = replaced.join(report, keys, "anti").select(to_ndjson("delete"))
        actions = report.select(to_ndjson("index", document).alias("lines")).union(
            deletes
        )
        sent_counts = actions.mapInArrow(send_partition, "sent long")
        sent_counts.write.format("noop").mode("append").save()

    def _send(self, actions: list[str]) -> None:
        """Send a bulk request, retrying transient failures with backoff."""
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        for delay in (0, *self.retry_pauses):
            time.sleep(delay)
            try:
                response = self.post(
                    f"{self.url}/_bulk", "".join(actions).encode(), headers
                )
            except OSError as error:
                last_error = error
                continue
            results = [
                result
                for item in json.loads(response)["items"]
                for result in item.values()
            ]
            failed = [
                pair
                for pair in zip(actions, results, strict=True)
                if "error" in pair[1]
            ]
            if not failed:
                return
            actions, last_error = [action for action, _ in failed], failed[0][1][
                "error"
            ]
            statuses = [result["status"] for _, result in failed]
            if any(
                status < 500 and status != _TOO_MANY_REQUESTS for status in statuses
            ):
                break
        raise RuntimeError(
            f"index {self.name} did not take {len(actions)} documents: {last_error}"
        )
