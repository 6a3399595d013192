"""Check results and partitioning of searches too large for one broadcast or one task per core."""

import numpy as np
import pytest

from chartrhyme import session
from chartrhyme.operators import index as indexes
from chartrhyme.operators import probes, skew
from chartrhyme.operators.bars import clean_bars, coarse_prices, last_prices
from chartrhyme.operators.index import WindowIndex
from chartrhyme.sources.catalog import read_table
from tests.support import (
    get_executed_operators,
    create_df,
    collect_sorted_rows,
    create_series,
    settings,
)

SNAPSHOTS_SCHEMA = "symb string, turn int, live struct<price: array<double>>"


@pytest.fixture(scope="module")
def history(spark):
    rng = np.random.default_rng(1)
    return create_series(
        spark, **{f"S{number}": rng.random(3000) for number in range(12)}
    )


@pytest.fixture(scope="module")
def snapshots(spark):
    rng = np.random.default_rng(2)
    rows = [(f"S{n % 13}", n, {"price": rng.random(20).tolist()}) for n in range(26)]
    return create_df(
        spark, SNAPSHOTS_SCHEMA, [*rows, ("S0", -1, {"price": [1.0] * 20})]
    )


@pytest.fixture(scope="module")
def expected(history, snapshots):
    blocks_df = history.window_blocks(20, follow=1)
    return collect_sorted_rows(
        probes.match_snapshots(blocks_df, snapshots, ["turn"], "left")
    )


@pytest.fixture(scope="module")
def compact(history, tmp_path_factory):
    return WindowIndex.build(
        history, str(tmp_path_factory.mktemp("index")), 20, is_compact=True
    )


@pytest.fixture
def windows_stay(monkeypatch):
    monkeypatch.setattr(
        skew, "grid_join", lambda *_, **__: pytest.fail("windows were shuffled")
    )


@pytest.mark.usefixtures("windows_stay")
def test_cached_index_search_does_not_shuffle_windows(
    spark, monkeypatch, compact, snapshots, expected
):
    monkeypatch.setattr(indexes, "_BYTES_PER_SHELF", 10**6)
    with settings(
        spark, {skew.BROADCAST_SETTING: 4000}
    ), compact.held() as cached_index:
        assert len(cached_index.shelves) == 3
        assert (
            collect_sorted_rows(
                probes.match_in_index(cached_index, snapshots, ["turn"], "left")
            )
            == expected
        )
    assert not any(shard_df.storageLevel.useMemory for shard_df in cached_index.shelves)


def test_only_skewed_buckets_fall_back_to_shuffle(spark, compact, snapshots):
    hot_key_df = create_df(
        spark,
        SNAPSHOTS_SCHEMA,
        [("S3", 100 + n, {"price": [1.0] * 20}) for n in range(30)],
    )
    probes_df = probes._as_probes(snapshots.union(hot_key_df), ["symb", "turn"])
    with settings(spark, {skew.BROADCAST_SETTING: 4000}):
        *broadcast_groups, skewed_buckets = probes._plan_broadcast_passes(
            compact, probes_df
        )
    bucket_by_symbol = dict(
        collect_sorted_rows(probes_df.select("symb", compact.bucket))
    )
    assert len(broadcast_groups) == 2 and skewed_buckets == [bucket_by_symbol["S3"]]
    assert sorted(sum(broadcast_groups, skewed_buckets)) == sorted(
        set(bucket_by_symbol.values())
    )


def test_shuffled_search_partition_count_scales_with_probe_size(
    spark, monkeypatch, snapshots
):
    monkeypatch.setattr(skew, "_PROBE_BYTES_PER_TASK", 500)
    probes_df = probes._as_probes(snapshots, ["symb", "turn"])
    with settings(spark, {skew.BROADCAST_SETTING: 0}):
        tiles_df = skew.attach_probes(
            create_df(spark, "symb string", [("S1",)]), probes_df, ["symb"]
        )
    assert tiles_df.rdd.getNumPartitions() == 11
    assert collect_sorted_rows(tiles_df.selectExpr("explode(probes.turn)")) == [
        (1,),
        (14,),
    ]


def test_cached_compact_index_partition_count_depends_on_scaled_size(
    monkeypatch, compact
):
    assert compact.scaled_bytes() == 12 * 2981 * 20 * 4
    monkeypatch.setattr(indexes, "_SCALED_BYTES_PER_TASK", 400_000)
    with compact.held() as cached_index:
        assert cached_index.blocks().rdd.getNumPartitions() == 7


@pytest.mark.usefixtures("windows_stay")
def test_saved_index_search_does_not_shuffle_windows(
    spark, tmp_path, history, snapshots, expected
):
    saved_index = WindowIndex.build(history, str(tmp_path), 20)
    with settings(spark, {skew.BROADCAST_SETTING: 4000}):
        assert (
            collect_sorted_rows(
                probes.match_in_index(saved_index, snapshots, ["turn"], "left")
            )
            == expected
        )


@pytest.fixture
def bars_for_five_tasks(spark, market, monkeypatch):
    bars_df = read_table(spark, market, "minute_bars")
    monkeypatch.setattr(
        session, "_BYTES_PER_GROUPING_TASK", session.input_bytes(bars_df) // 5
    )
    return bars_df


def test_bar_rollup_uses_one_shuffle_sized_by_input(bars_for_five_tasks):
    coarse_df = coarse_prices(bars_for_five_tasks, (3, 10))
    assert (
        sum(line.startswith("Exchange") for line in get_executed_operators(coarse_df))
        == 1
    )
    assert coarse_df.rdd.getNumPartitions() == 5
    for grain in (3, 10):
        expected_df = last_prices(clean_bars(bars_for_five_tasks), 60 * grain)
        assert collect_sorted_rows(
            coarse_df.filter(f"grain_minutes = {grain}"), *expected_df.columns
        ) == collect_sorted_rows(expected_df)
    with pytest.raises(ValueError, match="divide a day"):
        coarse_prices(bars_for_five_tasks, (7,))


def test_bar_numbering_partition_count_scales_with_input_size(bars_for_five_tasks):
    bars_df = bars_for_five_tasks
    runs_df = skew.pack_runs(
        bars_df, ["symb"], ["ts"], ["price"], 100, condense=clean_bars
    )
    totals_df = runs_df.selectExpr("count(DISTINCT part)", "sum(run_size)")
    assert collect_sorted_rows(totals_df) == [(5, clean_bars(bars_df).count())]
