"""Producer-side export: serialize bars into the wide JSON objects that the service reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from chartrhyme.functions.clock import minute_label
from chartrhyme.operators.windows import latest_bars
from chartrhyme.sources.wide_json import decode_objects, encode_object


def encode_wide_json(
    minute_bars: DataFrame, count: int, min_count: int = 1
) -> DataFrame:
    """Encode each symbol's latest `count` bars as a JSON `payload`, if it has at least `min_count`.

    `minute_bars` must have at most one bar per symbol and minute. Labels are yyyyMMddHHmm.
    """
    labels = transform("live.ts", minute_label)
    payload = encode_object(col("symb"), labels, col("live.price"))
    return latest_bars(minute_bars, count, min_count).select(payload.alias("payload"))


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """Read `encode_wide_json` output from text lines as `payload`, `symb`, `ts` and `price`."""
    lines = spark.read.text(path).withColumn("payload", col("value"))
    # Every exported object has a symbol, so a symbol the decoder rejects must be the empty string.
    return decode_objects(lines, "value").fillna({"symb": ""}).drop("object_pos")
