"""Tests for stored tables, the window index and scratch folders."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, length

from chartrhyme.operators.index import WindowIndex
from chartrhyme.plans.bars import bar_corrections_merge
from chartrhyme.sources.catalog import read_table
from chartrhyme.sources.folders import child_names, publish
from chartrhyme.sources.scratch import (
    iterate,
    materialize,
    scratch_folder,
    scratch_scope,
)
from chartrhyme.sources.stored import AppendTable, KeyedTable, bucket_of
from tests import brute_force
from tests.support import create_df, collect_sorted_rows, create_series

SCHEMA = "key string, value int"


def test_failed_write_publishes_nothing_and_can_be_retried(spark, tmp_path):
    def fail_midway(path):
        Path(path).mkdir()
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        publish(spark, str(tmp_path), "result", fail_midway)
    assert child_names(spark, str(tmp_path)) == []
    publish(spark, str(tmp_path), "result", lambda path: Path(path).mkdir())
    assert "result" in child_names(spark, str(tmp_path))


def test_append_is_idempotent_per_commit(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for commit in (0, 1, 1):
        table.append(create_df(spark, SCHEMA, [("a", commit)]), commit)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize("buckets", [1, 16])
def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, buckets):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], bucket_of("key", buckets))
    steps = [
        ([("a", 1), ("a", 2), ("b", 1)], [], [("a", 1), ("a", 2), ("b", 1)]),
        ([("a", 3), ("c", 1)], ["a"], [("a", 3), ("b", 1), ("c", 1)]),
        ([], ["b", "c", "x"], [("a", 3)]),
        ([("b", 2)], [], [("a", 3), ("b", 2)]),
    ]
    for commit, (rows, delete_keys, expected) in enumerate(steps, 9):
        deletes = create_df(spark, "key string", [(key,) for key in delete_keys])
        for _ in range(2):
            table.upsert(create_df(spark, SCHEMA, rows), commit, delete=deletes)
        assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read(before=12)) == steps[2][2]


def test_writer_rewrites_only_affected_partitions_and_expires_own_old_versions(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], length("key"))

    open_table().replace(create_df(spark, SCHEMA, [("a", 0)]))
    table = open_table()
    table.upsert(create_df(spark, SCHEMA, [("a", 1), ("bb", 1)]))
    for value in range(2, 5):
        table.upsert(create_df(spark, SCHEMA, [("a", value)]))
    retained_paths = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/part=*")
    )
    assert retained_paths == [
        "version-0/part=1",
        "version-1/part=2",
        "version-3/part=1",
        "version-4/part=1",
    ]
    assert collect_sorted_rows(open_table().read()) == [("a", 4), ("bb", 1)]


def test_exchange_rewrites_only_changed_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], col("value"))
    table.replace(create_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 2), ("d", 3)]))
    table.exchange(
        table.read().filter("key < 'c'"),
        create_df(spark, SCHEMA, [("a", 1), ("b", 4)]),
        1,
    )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 4), ("c", 2), ("d", 3)]
    assert {path.name for path in tmp_path.glob("version-1/part=*")} == {
        "part=2",
        "part=4",
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("is_compact", [False, True])
def test_index_refresh_matches_full_rebuild_and_rewrites_only_affected_symbols(
    spark, tmp_path, is_compact
):
    prices = [i * i % 17 for i in range(120)] + [3, 3, 3]
    history = create_series(spark, A=prices, B=prices, C=[1, 5])
    index = WindowIndex.build(history, str(tmp_path), 3, is_compact)
    schema = "symb string, ts long, is_delete boolean, price double"
    index.refresh(
        create_df(spark, schema, [("A", 0, True, None), ("C", 2, False, 2.0)])
    )
    assert collect_sorted_rows(
        index.scaled_windows(), "symb", "start_idx", "scaled"
    ) == [
        (symb, start, brute_force.min_max_scale(window))
        for symb, values in {"A": prices[1:], "B": prices, "C": [1, 5, 2]}.items()
        for start, window in enumerate(brute_force.windows(values, 3))
    ]
    assert {
        row.symb for row in spark.read.parquet(f"{tmp_path}/version-1").collect()
    } == {"A", "C"}


def test_saved_index_prunes_to_one_bucket_for_single_symbol(spark, tmp_path):
    history = create_series(spark, **{f"S{i}": [1, 3, 2, i] for i in range(60)})
    WindowIndex.build(history, str(tmp_path), size=3)
    index = WindowIndex.open(spark, str(tmp_path))
    symbols = create_df(spark, "symb string", [("S7",)])
    folders = [
        {Path(f).parent for f in index.blocks(s).inputFiles()} for s in (symbols, None)
    ]
    assert len(folders[0]) == 1 and len(folders[1]) > 10
    assert ("S7",) in collect_sorted_rows(index.blocks(symbols), "symb")
    with index.held() as cached_index:
        assert collect_sorted_rows(cached_index.blocks(symbols)) == collect_sorted_rows(
            index.blocks(symbols)
        )
        assert cached_index.held_blocks.storageLevel.useMemory
    assert not cached_index.held_blocks.storageLevel.useMemory


def test_invalid_corrections_are_quarantined_once(spark, market, tmp_path):
    bar_corrections_merge(spark, market, str(tmp_path))
    quarantined = read_table(spark, str(tmp_path), "unusable_corrections")
    assert collect_sorted_rows(quarantined, "correction_id", "reason") == [
        (4, "bad_price"),
        (11, "unknown_kind"),
        (12, "unknown_kind"),
        (13, "no_bar_named"),
        (14, "no_bar_named"),
    ]


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = scratch_folder(spark)
    with scratch_scope(spark):
        inner_dir = scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_dir.startswith(checkpoint_dir) and inner_dir.startswith(checkpoint_dir)
    assert [
        Path(urlparse(folder).path).exists() for folder in (outer_dir, inner_dir)
    ] == [True, False]


def test_iterate_retains_only_last_materialized_table(spark):
    def increment_id(df):
        return materialize(df).selectExpr("id + 1 AS id")

    with scratch_scope(spark):
        result = iterate(spark.range(1), increment_id, lambda df: df.first().id == 3)
        scope_dir = Path(urlparse(scratch_folder(spark)).path).parent
        assert (
            collect_sorted_rows(result) == [(3,)]
            and len(list(scope_dir.rglob("_SUCCESS"))) == 1
        )
