"""Compare trailing window aggregates with brute-force sums over each frame."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from chartrhyme.operators.frames import trailing_vwap
from tests.support import NO_COALESCE_CONF, create_df, collect_sorted_rows, settings

SCHEMA = "tick_id long, symb string, ts timestamp_ntz, price double, volume long"
FRAME_DURATION = timedelta(minutes=5)


@pytest.fixture(scope="module")
def ticks():
    rng = random.Random(6)
    start = datetime(1969, 12, 31, 22)
    offsets = [rng.uniform(0, 14_400) for _ in range(700)]
    offsets += [
        rng.randrange(0, 14_400, 150) + rng.choice([0, 0, -1e-6, 1e-6])
        for _ in range(400)
    ]
    offsets += (
        [7_000] * 40 + [7_000 + rng.uniform(0, 0.05) for _ in range(40)] + [7_300.02]
    )
    volumes = [None, -3, 0, 1, 20, 2**33]
    rows = [
        (
            i,
            "AAAB"[i % 4],
            start + timedelta(seconds=offset),
            rng.uniform(1, 2),
            rng.choice(volumes),
        )
        for i, offset in enumerate(offsets)
    ]
    return [*rows, (-1, "A", start + timedelta(seconds=100), 1e200, 2**50)]


def brute_force_frame_aggregates(ticks):
    for tick_id, symb, ts, price, _ in sorted(ticks):
        symbol_ticks = (tick[2:] for tick in ticks if tick[1] == symb)
        frame = [
            (p, max(volume or 0, 0))
            for tick_ts, p, volume in symbol_ticks
            if ts - FRAME_DURATION < tick_ts <= ts
        ]
        volume = sum(weight for _, weight in frame)
        vwap = math.fsum(p * weight for p, weight in frame) / volume if volume else None
        yield tick_id, symb, ts, price, len(frame), volume, vwap and pytest.approx(
            vwap, rel=1e-13
        )


@pytest.mark.parametrize(
    "max_bucket_rows", [10**6, 40, 0], ids=["plain", "mixed", "crowded"]
)
def test_vwap_is_accurate_at_frame_boundaries_and_after_outlier(
    spark, ticks, max_bucket_rows
):
    actual = collect_sorted_rows(
        trailing_vwap(create_df(spark, SCHEMA, ticks), max_bucket_rows=max_bucket_rows)
    )
    assert actual == list(brute_force_frame_aggregates(ticks))
    assert len({(*row[1:3], *row[4:]) for row in actual}) == len(
        {row[1:3] for row in actual}
    )


def test_skewed_symbol_is_spread_across_partitions(spark, ticks):
    with settings(spark, {"spark.sql.shuffle.partitions": 16, **NO_COALESCE_CONF}):
        skewed_df = trailing_vwap(create_df(spark, SCHEMA, ticks)).filter("symb = 'A'")
        partition_sizes = Counter(
            skewed_df.select(spark_partition_id(), "vwap").toArrow()[0].to_pylist()
        )
    assert (
        len(partition_sizes) > 12
        and max(partition_sizes.values()) < partition_sizes.total() / 4
    )
