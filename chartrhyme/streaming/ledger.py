"""Deduplicate a stream across micro-batches, however late or far apart the duplicates arrive.

`dropDuplicates` either keeps unbounded state or needs a watermark, which drops late records. It
also shuffles all duplicates of a record to one task. This store keeps seen IDs in Parquet,
partitioned by arrival hour. Duplicates share the original's arrival time, so a micro-batch reads
only the partitions for its own hours.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chartrhyme.functions.clock import epoch_hour
from chartrhyme.sources.folders import exists


@dataclass(frozen=True)
class SeenRecordStore:
    """Stores seen record IDs at `path`, partitioned by the hour of the `arrival` column."""

    path: str
    ids: tuple[str, ...]
    arrival: str

    def admit(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Register a micro-batch's distinct records and return those not seen in an earlier one.

        A retried micro-batch ignores its own entries, so it returns the same records.
        """
        spark = records.sparkSession
        hour = epoch_hour(col(self.arrival)).alias("hour")
        hours = records.select(hour).distinct().collect()
        partition_paths = (f"{self.path}/hour={row.hour}" for row in hours)
        existing_paths = [path for path in partition_paths if exists(spark, path)]
        entries = records.select(
            *self.ids, lit(batch_id).cast("long").alias("trigger"), hour
        )
        seen_ids = spark.read.schema(entries.drop("hour").schema).parquet(
            *existing_paths
        )
        by_hour = entries.repartitionByRange("hour", *self.ids)
        by_hour.write.parquet(self.path, "append", partitionBy="hour")
        return records.join(
            seen_ids.filter(col("trigger") < batch_id), list(self.ids), "anti"
        )
