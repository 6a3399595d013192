"""Tests for data skew handling: rows with a hot key must be distributed across tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from chartrhyme.operators import skew
from chartrhyme.operators.graphs import connected_components, find_roots
from chartrhyme.operators.series import Series
from chartrhyme.sources.scratch import materialize
from tests.support import NO_COALESCE_CONF, create_df, collect_sorted_rows, settings


def create_skewed_df(spark, count):
    """Create a DataFrame backed by eight files, where 90% of rows have the key `hot`."""
    key = when(col("id") % 10 > 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(0, count, 1, 8).select(key.alias("symb"), col("id").alias("ts"))
    return materialize(df)


def largest_task_share(df):
    counts = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def eight_tasks(spark, monkeypatch):
    monkeypatch.setattr("chartrhyme.session._BYTES_PER_TASK", 1)
    with settings(spark, {"spark.sql.shuffle.partitions": 8, **NO_COALESCE_CONF}):
        yield


@pytest.mark.usefixtures("as_if_large")
def test_long_series_is_indexed_and_searched_across_tasks(spark):
    bars = create_skewed_df(spark, 20_000).withColumn("price", rand(1))
    runs = skew.pack_runs(bars, ["symb"], ["ts"], ["price"], limit=100)
    assert runs.agg(F.max(F.size("price")), F.sum("run_size")).first() == (100, 20_000)
    assert runs.filter("symb = 'hot'").select("part").distinct().count() >= 7
    assert largest_task_share(Series.from_bars(bars).past_beside_snapshot(59)) < 0.3


def test_grid_join_matches_inner_join_and_balances_partitions(spark):
    left = create_skewed_df(spark, 300)
    right = create_skewed_df(spark, 200).toDF("symb", "other")
    joined = skew.grid_join(left, right, ["symb"], cell=(8, 8))
    assert collect_sorted_rows(joined) == collect_sorted_rows(left.join(right, "symb"))
    assert largest_task_share(joined) < 0.3


def test_hot_key_is_split_even_when_unmatched(spark):
    right = create_skewed_df(spark, 200).filter("symb != 'hot'")
    grid_sizes = skew._grid_sizes(
        create_skewed_df(spark, 300), right, ["symb"], cell=(30, 30), cells=100
    )
    assert collect_sorted_rows(grid_sizes) == [("hot", 9, 1)]


def test_lookup_join_allows_aqe_skew_join_optimization(spark, capsys):
    df = create_skewed_df(spark, 30_000)
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, thresholds):
        joined = skew.lookup_join(df, df.groupBy("symb").count(), ["symb"])
        assert "skew=true" in get_final_plan(joined, capsys)


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_key_below_and_above_threshold(spark, limit):
    ranked = skew.top_per_key(
        create_skewed_df(spark, 4000), ["symb"], ["ts"], limit, rank="place"
    )
    expected_ts = [ts for ts in range(4000) if ts % 10][:limit]
    assert collect_sorted_rows(ranked.filter("symb = 'hot'"), "place", "ts") == list(
        enumerate(expected_ts, 1)
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**4, False)])
def test_probes_are_broadcast_only_within_size_limit(
    spark, capsys, limit, is_broadcast
):
    probes = create_skewed_df(spark, 3000).withColumn("shape", lit([1.0, 2.0]))
    blocks = create_df(
        spark, "symb string, block int", [("hot", 0), ("hot", 1), ("10", 0), ("x", 0)]
    )
    with settings(spark, {skew.BROADCAST_SETTING: limit}):
        joined = skew.attach_probes(blocks, probes, ["symb"])
    assert (
        bool(re.search(r"BroadcastHashJoin .*Inner", get_final_plan(joined, capsys)))
        == is_broadcast
    )
    total_probes, max_batch_size = joined.agg(
        F.sum(F.size("probes")), F.max(F.size("probes"))
    ).first()
    assert total_probes == 2 * 2700 + 1 and max_batch_size <= 512


def test_hot_key_is_distributed_across_all_tasks_by_default(spark):
    probes = create_skewed_df(spark, 111_112).withColumn("shape", lit([1.0] * 59))
    joined = skew.attach_probes(
        create_df(spark, "symb string", [("hot",)]), probes, ["symb"]
    )
    batches = collect_sorted_rows(joined.select(spark_partition_id(), F.size("probes")))
    assert (
        sum(size for _, size in batches) == 100_000
        and max(size for _, size in batches) <= 512
    )
    assert (
        len({partition_id for partition_id, _ in batches})
        >= spark.sparkContext.defaultParallelism
    )


def test_connected_components_on_permuted_chain_and_star_graph(spark):
    chain = [i * 37 % 64 for i in range(64)]
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 900),
    ]
    components = connected_components(
        create_df(spark, "a int, b int", edges + edges[:3])
    )
    assert collect_sorted_rows(components) == [
        *((node, 0) for node in range(1, 64)),
        *((node, 100) for node in [*range(101, 140), 500]),
    ]


def test_pointer_doubling_finds_root_of_deep_chain(spark):
    nodes = [("A", i, max(i - 1, 0), min(i, 1), i == 0) for i in range(70)]
    schema = "symb string, node int, ancestor int, depth int, at_root boolean"
    roots = find_roots(create_df(spark, schema, nodes), ["symb"], "node")
    assert collect_sorted_rows(roots, "node", "ancestor", "depth") == [
        (i, 0, i) for i in range(70)
    ]
