"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from chartrhyme.plans import inputs
from chartrhyme.plans.sql import build_statement
from chartrhyme.sources.catalog import read_table
from chartrhyme.streaming import kafka, matches
from tests.feeds import BASE_TIME
from tests.support import collect_sorted_rows

SNAPSHOT = json.dumps({"7": 1, "8": 2, "9": 4, "symb": "A"})


def make_out_of_order_batches(arrival_col, partition_filter, early_cutoff, late_cutoff):
    """Return SQL predicates that split the input into three out-of-order batches.

    The latest rows matching `partition_filter` arrive first, then older rows, then the remaining
    rows from the other partition. The cutoffs fall in the middle of a batch interval.
    """
    from_early, from_late = (
        f"{arrival_col} >= TIMESTAMP_NTZ '{cutoff}'"
        for cutoff in (early_cutoff, late_cutoff)
    )
    older_filter = f"NOT {from_late} AND ({partition_filter} OR NOT {from_early})"
    return (
        f"{from_late} AND {partition_filter}",
        older_filter,
        f"{from_early} AND NOT {partition_filter}",
    )


@pytest.fixture(scope="module")
def service(spark, market):
    with inputs.match_service(spark, market).held() as cached_service:
        yield cached_service


def test_kafka_options_start_at_latest_offset():
    assert kafka.kafka_options("broker.invalid:9092", ["bars", "trial"], "charts") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "bars,trial",
        "startingOffsets": "latest",
        "kafka.group.id": "charts",
    }
    assert "kafka.group.id" not in kafka.kafka_options("broker.invalid:9092", ["bars"])


def test_kafka_records_are_converted_to_messages(spark):
    record = spark.sql(
        "SELECT binary(NULL) AS key, binary('가') AS value, 'bars' AS topic, 2 AS partition,"
        " 7L AS offset, TIMESTAMP '2024-01-02 09:00:00' AS timestamp"
    )
    assert collect_sorted_rows(kafka.as_messages(record)) == [
        (7, 2, "bars", BASE_TIME, None, "가")
    ]
