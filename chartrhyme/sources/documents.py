"""Dashboard table that stores the latest report for each symbol and version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, xxhash64

from chartrhyme.sources.report_csv import report_schema
from chartrhyme.sources.scratch import materialize
from chartrhyme.sources.stored import KeyedTable, bucket_of

_KEYS = ["symb", "version"]


class ReportDocuments:
    """A keyed table that supports idempotent, out-of-order loads of the service's batches.

    Each version is split into `buckets` partitions, and a load reads and writes only the
    affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        schema = f"batch_start timestamp_ntz, {report_schema()}"
        partition_expr = xxhash64("version", bucket_of("symb", buckets))
        self._table = KeyedTable(spark, path, schema, _KEYS, partition_expr)

    def load(self, batches: DataFrame) -> None:
        """Upsert the latest report per symbol and version if it is newer than any stored one."""
        batches = materialize(batches)
        existing = self._table.read(self._table.parts_of(batches))
        latest_incoming, latest_stored = (
            df.groupBy(*_KEYS).agg(F.max("batch_start").alias(name))
            for df, name in ((batches, "batch_start"), (existing, "stored_start"))
        )
        is_newer = nvl(col("batch_start") > col("stored_start"), lit(True))
        upsert_keys = latest_incoming.join(latest_stored, _KEYS, "left").filter(
            is_newer
        )
        self._table.upsert(batches.join(upsert_keys, [*_KEYS, "batch_start"], "semi"))

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._table.read()
