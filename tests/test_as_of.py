"""Test running aggregates against window functions, and the as-of join against a nested loop."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from chartrhyme.operators.as_of import as_of_join
from chartrhyme.operators.outcomes import trade_markouts
from chartrhyme.operators.running import running_aggregates
from tests.support import (
    NO_COALESCE_CONF,
    get_executed_operators,
    create_df,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("thin_slices")

SCHEMA = "id int, key string, at long"
EDGE_CASE_ROWS = [
    (None, 5),
    ("a", None),
    ("a", -(2**63)),
    ("a", 2**63 - 1),
    ("c", 0),
    ("c", 0),
]


def make_timestamped_rows(seed, count, *extra_rows):
    rng = random.Random(seed)
    rows = [
        (rng.choice("aaab"), rng.choice([7, rng.randint(-60, 60)]))
        for _ in range(count)
    ]
    return [(i, *row) for i, row in enumerate([*rows, *EDGE_CASE_ROWS, *extra_rows])]


def run_as_of_join(spark, left, right, **options):
    input_dfs = create_df(spark, SCHEMA, left), create_df(spark, SCHEMA, right)
    return as_of_join(*input_dfs, ["key"], col("at"), col("at"), "match", **options)


def nested_loop_join(left, right, forward=False, strict=False, tolerance=2**64):
    for left_id, key, left_ts in sorted(left, key=lambda row: row[0]):
        key_matches = [
            (i, t) for i, k, t in right if k == key and None not in (k, t, left_ts)
        ]
        gaps = [(t - left_ts if forward else left_ts - t, i) for i, t in key_matches]
        candidates = [(-gap, i) for gap, i in gaps if strict <= gap <= tolerance]
        yield left_id, max(candidates, default=(0, None))[1]


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_running_aggregates_match_window_functions(spark, keys):
    value = when(col("id") % 5 == 0, col("id") % 17 - 8)
    aggregates = {"total": F.sum, "least": F.min, "most": F.max}
    df = create_df(
        spark, SCHEMA, make_timestamped_rows(1, 400, *((None, ts) for ts in range(40)))
    )
    df = df.withColumns(dict.fromkeys(aggregates, value))
    window = Window.partitionBy(*keys)
    window_exprs = {
        name: agg_func(name).over(window.orderBy("at"))
        for name, agg_func in aggregates.items()
    }
    assert collect_sorted_rows(
        running_aggregates(df, keys, ["at"], aggregates)
    ) == collect_sorted_rows(df.withColumns(window_exprs))


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"strict": True, "tolerance": 3},
        {"forward": True, "strict": True},
        {"tolerance": 0},
    ],
    ids=str,
)
def test_as_of_join_matches_nested_loop_join(spark, options):
    left = make_timestamped_rows(2, 400, ("d", 1))
    right = make_timestamped_rows(3, 40)
    left += left[:5]
    joined_df = run_as_of_join(spark, left, right, **options)
    assert joined_df.columns == ["id", "key", "at", "match"]
    assert collect_sorted_rows(joined_df, "id", "match.id") == list(
        nested_loop_join(left, right, **options)
    )


def test_skewed_timestamp_is_spread_across_partitions_without_join_operator(spark):
    left = [(i, "a", 9) for i in range(3000)]
    with settings(spark, {"spark.sql.shuffle.partitions": 16, **NO_COALESCE_CONF}):
        joined_df = run_as_of_join(spark, left, [(1, "a", -(10**15))])
        partition_counts = Counter(
            collect_sorted_rows(joined_df.select(spark_partition_id(), "match.id"))
        )
        assert not any(
            "Join" in op or "Cartesian" in op
            for op in get_executed_operators(joined_df)
        )
    assert {match_id for _, match_id in partition_counts} == {
        1
    } and partition_counts.total() == len(left)
    assert len(partition_counts) > 12 and max(partition_counts.values()) < len(left) / 4


def test_plan_size_grows_logarithmically_with_slice_count(spark):
    df = create_df(spark, SCHEMA, [(i, "a", i) for i in range(3000)])
    plan = (
        running_aggregates(df, ["key"], ["at"], {"id": F.sum})
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.subqueriesAll().size() <= 16


def test_as_of_join_handles_empty_inputs(spark):
    assert collect_sorted_rows(run_as_of_join(spark, [(1, "a", 1)], [])) == [
        (1, "a", 1, None)
    ]
    assert run_as_of_join(spark, [], [(1, "a", 1)]).isEmpty()


def test_markout_uses_last_trade_on_timestamp_tie_and_ends_before_session_close(spark):
    def timestamp_at(seconds):
        return datetime(2024, 3, 19, 9) + timedelta(seconds=seconds)

    trades = [(0, -1, 9.0), (1, 0, 10.0), (3, 60, 15.0), (2, 60, 12.0), (4, 140, 30.0)]
    schema = "tick_id long, symb string, ts timestamp_ntz, price double"
    ticks_df = create_df(
        spark,
        schema,
        [(i, "A", timestamp_at(seconds), price) for i, seconds, price in trades],
    )
    schema = "session_date date, open_ts timestamp_ntz, close_ts timestamp_ntz"
    sessions_df = create_df(
        spark, schema, [(timestamp_at(0).date(), timestamp_at(0), timestamp_at(200))]
    )
    markouts_df = trade_markouts(ticks_df, sessions_df, horizons=[60])
    assert collect_sorted_rows(markouts_df, "tick_id", "markout") == [
        (1, 0.5),
        (2, 0.25),
        (3, 0.0),
    ]
