"""Compare the overlap join with a nested loop join, and covered spans with pointwise counts."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from chartrhyme.operators import intervals
from chartrhyme.operators.outages import feed_outages
from chartrhyme.operators.watchlists import concurrent_episodes
from tests.support import get_executed_operators, create_df, collect_sorted_rows

EDGE_CASE_ROWS = [
    ("a", 5, 4),
    ("a", None, 4),
    (None, 0, 9),
    ("a", -(2**63), 2**63 - 1),
    ("b", -1, 0),
]


def generate_intervals(seed, count):
    rng = random.Random(seed)
    starts = (rng.randint(-3000, 3000) for _ in range(count))
    rows = [
        (rng.choice("aaab"), start, start + int(2 ** rng.uniform(-2, 13)))
        for start in starts
    ]
    return rows + rows[:5] + EDGE_CASE_ROWS


def run_overlap_join(spark, left, right):
    input_dfs = (
        create_df(
            spark,
            f"{side} int, key string, {side}_lo long, {side}_hi long",
            [(i, *row) for i, row in rows],
        )
        for side, rows in (("l", enumerate(left)), ("r", enumerate(right)))
    )
    bounds = ((col(f"{side}_lo"), col(f"{side}_hi")) for side in "lr")
    return intervals.overlap_join(*input_dfs, ["key"], *bounds)


def nested_loop_join(left, right):
    return [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if None not in (*a, *b) and a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2])
    ]


@pytest.mark.parametrize("cell", [(1024, 1024), (4, 4)], ids=["plain", "crowded"])
def test_overlap_join_emits_each_pair_once_for_any_interval_length(
    spark, monkeypatch, cell
):
    monkeypatch.setattr(intervals, "_CELL", cell)
    left = generate_intervals(1, 300)
    right = generate_intervals(2, 300)
    pairs_df = run_overlap_join(spark, left, right)
    assert collect_sorted_rows(pairs_df, "l", "r") == nested_loop_join(left, right)
    assert sorted(pairs_df.columns) == ["key", "l", "l_hi", "l_lo", "r", "r_hi", "r_lo"]
    assert not any(
        "NestedLoop" in op or "Cartesian" in op
        for op in get_executed_operators(pairs_df)
    )


def test_overlap_join_matches_points_to_containing_ranges(spark):
    points = [("a", point, point) for point in range(-70, 70)]
    ranges = generate_intervals(3, 200)
    assert collect_sorted_rows(
        run_overlap_join(spark, points, ranges), "l", "r"
    ) == nested_loop_join(points, ranges)
    assert run_overlap_join(spark, points, []).isEmpty()


def test_long_interval_explodes_to_two_bins_when_other_side_is_short(spark):
    intervals_df = create_df(spark, "lo long, hi long", [(-5, 10**15)])
    with_level_df = intervals._with_span_level(
        intervals_df, (col("lo"), col("hi")), "_span_l"
    )
    assert (
        intervals._explode_to_bins(
            with_level_df, "_span_l", other_levels=[3, 6]
        ).count()
        == 2
    )


def test_concurrent_episodes_include_endpoints_and_deduplicate_across_watchlists(spark):
    def to_ts(days):
        return datetime(1969, 12, 25) + timedelta(days=days)

    episodes_df = create_df(
        spark,
        "symb string, first_idx long, start_ts timestamp_ntz, end_ts timestamp_ntz,"
        " peak_similarity double",
        [
            ("A", 0, to_ts(0), to_ts(1), 0.9),
            ("A", 7, to_ts(0.5), to_ts(9000), 0.85),
            ("B", 3, to_ts(1), to_ts(2), 0.88),
            ("B", 9, to_ts(9000.001), to_ts(9001), 0.99),
            ("C", 0, to_ts(0), to_ts(2), 0.99),
        ],
    )
    memberships = [(1, "A"), (1, "B"), (2, "B"), (2, "A"), (3, "C")]
    members_df = create_df(spark, "list_id long, symb string", memberships)
    assert collect_sorted_rows(concurrent_episodes(episodes_df, members_df)) == [
        ("A", 0, "B", 3, to_ts(1), to_ts(1), 0.88),
        ("A", 7, "B", 3, to_ts(1), to_ts(2), 0.85),
    ]


def brute_force_overlap_depths(rows, min_depth):
    for key in (None, "a", "b"):
        key_intervals = [(lo, hi) for k, lo, hi in rows if k == key and lo is not None]
        depths = {
            point: sum(lo <= point < hi for lo, hi in key_intervals)
            for point in range(-310, 400)
        }
        for meets_min_depth, points in groupby(
            depths, lambda point: depths[point] >= min_depth
        ):
            if meets_min_depth:
                span = list(points)
                yield key, span[0], span[-1] + 1, max(map(depths.get, span))


@pytest.mark.usefixtures("thin_slices")
@pytest.mark.parametrize("min_depth", [1, 3])
def test_covered_spans_match_brute_force(spark, min_depth):
    rng = random.Random(4)
    starts = (rng.randint(-300, 300) for _ in range(200))
    rows = [
        (rng.choice("aaab"), start, start + int(2 ** rng.uniform(-2, 5)))
        for start in starts
    ]
    rows += [
        *rows[:5],
        *EDGE_CASE_ROWS[:3],
        ("b", 350, 360),
        ("b", 360, 370),
        ("a", -250, -50),
    ]
    intervals_df = create_df(spark, "key string, lo long, hi long", rows)
    spans_df = intervals.covered_spans(
        intervals_df, ["key"], col("lo"), col("hi"), min_depth
    )
    assert collect_sorted_rows(spans_df) == list(
        brute_force_overlap_depths(rows, min_depth)
    )


def test_outage_requires_concurrent_gaps_in_half_of_symbols(spark):
    def to_ts(minutes):
        return datetime(2024, 3, 19, 9) + timedelta(minutes=minutes)

    arrival_minutes = {
        "A": [-60, 0, 10, 40, 50],
        "B": [5, 15, 35, 45, 500],
        "C": [0, 10, 20, 20, 31, 41, 100],
        "D": [0, 10, 20, 30, 40],
        None: [0, 100],
    }
    arrivals = [
        (symb, to_ts(minutes))
        for symb, offsets in arrival_minutes.items()
        for minutes in offsets
    ]
    ticks_df = create_df(spark, "symb string, received_at timestamp_ntz", arrivals)
    schema = "session_date date, open_ts timestamp_ntz, close_ts timestamp_ntz"
    sessions_df = create_df(spark, schema, [(to_ts(0).date(), to_ts(0), to_ts(390))])
    assert collect_sorted_rows(feed_outages(ticks_df, sessions_df)) == [
        (to_ts(0).date(), to_ts(15), to_ts(35), 1200.0, 3, 4)
    ]
