"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from chartrhyme.operators.bars import clean_bars
from chartrhyme.plans.registry import JOBS
from chartrhyme.sources.catalog import read_table
from tests.support import collect_sorted_rows, create_series


def get_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def test_clean_bars_pushes_down_filters_and_prunes_columns(spark, market, capsys):
    bars_df = clean_bars(read_table(spark, market, "minute_bars")).select(
        "symb", "ts", "price"
    )
    plan = get_plan(bars_df, capsys)
    assert re.search(r"PushedFilters: .*GreaterThan\(price,0.0\)", plan)
    assert "volume" not in plan and "partial_max_by" in plan


@pytest.mark.parametrize("name", ["best_match", "top_matches", "past_only_match"])
def test_blocks_are_scored_once_without_single_partition_shuffle(
    spark, market, capsys, name
):
    plan = get_plan(JOBS[name](spark, market), capsys)
    operators = parse_operators(plan)
    assert operators.count("ArrowEvalPython") == 1
    assert not {"BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"} & {
        *operators
    }
    assert "SinglePartition" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_blocks_are_sharded_in_one_shuffle(spark, capsys):
    series = create_series(spark, A=range(400), B=range(100))
    sharded_df = series.blocks(after=9, shard=col("block"))
    assert parse_operators(get_plan(sharded_df, capsys)).count("Exchange") == 1
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        series.blocks(after=9)
    )
    assignments = sharded_df.select("block", spark_partition_id()).collect()
    assert all(
        partition_id == block % spark.sparkContext.defaultParallelism
        for block, partition_id in assignments
    )


def test_filters_do_not_duplicate_json_parsing(spark, market, capsys):
    plan = get_plan(JOBS["latest_snapshots"](spark, market), capsys)
    assert plan.count("from_json(") == 2
    assert not any(
        "Python" in name or "Arrow" in name for name in parse_operators(plan)
    )
