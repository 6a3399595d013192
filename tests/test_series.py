"""Tests for series indexing and slicing."""

import pytest

from chartrhyme.operators.series import BLOCK_SIZE_SETTING
from chartrhyme.operators.windows import sliding_windows
from tests import brute_force
from tests.support import NO_COALESCE_CONF, collect_sorted_rows, create_series, settings

PRICES = {"long": list(range(100, 160)), "exact": list(range(14)), "one": [5]}


@pytest.fixture(scope="module", params=[1, 7, 2048])
def series(spark, request):
    with settings(spark, {BLOCK_SIZE_SETTING: request.param, **NO_COALESCE_CONF}):
        return create_series(spark, **PRICES)


def make_indexed_rows(transform):
    return sorted(
        (s, i, p)
        for s, prices in PRICES.items()
        for i, p in enumerate(transform(prices))
    )


def test_bars_are_indexed_across_partitions(series):
    assert collect_sorted_rows(
        series.bars(), "symb", "bar_idx", "price"
    ) == make_indexed_rows(lambda p: p)


def test_series_can_be_trimmed_at_both_ends(series):
    trimmed = series.without_last(3).last(20)
    assert collect_sorted_rows(
        trimmed.bars(), "symb", "bar_idx", "price"
    ) == make_indexed_rows(lambda p: p[:-3][-20:])


def test_every_window_occurs_exactly_once(series):
    windows = collect_sorted_rows(
        sliding_windows(series, 14), "symb", "start_idx", "prices"
    )
    assert windows == make_indexed_rows(lambda prices: brute_force.windows(prices, 14))


def test_blocks_include_preceding_and_following_bars(series):
    for symb, block, first_idx, prices in collect_sorted_rows(
        series.blocks(before=9, after=2), "symb", "block", "first_idx", "price"
    ):
        assert first_idx == max(block * series.block_size - 9, 0)
        assert prices == PRICES[symb][first_idx : (block + 1) * series.block_size + 2]


def test_snapshots_exclude_series_shorter_than_window(series):
    snapshots = collect_sorted_rows(series.snapshots(14), "symb", "live.price")
    assert snapshots == [("exact", PRICES["exact"]), ("long", PRICES["long"][-14:])]


def test_window_requires_at_least_two_bars(series):
    with pytest.raises(ValueError, match="at least 2 bars"):
        series.window_blocks(1)
