"""Test that approximate jobs stay within their documented error bounds of brute-force results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartrhyme.operators.neighbours import lookalikes, market_matches
from chartrhyme.plans import bars, discovery, matching
from chartrhyme.plans.market import approx_live_lookalikes, approx_market_match
from tests import brute_force
from tests.market import random_walk
from tests.support import create_df, collect_sorted_rows, run_sql, create_series

SNAPSHOTS_SCHEMA = "symb string, live struct<ts: array<long>, price: array<double>>"


def rank_error(value, values, quantile):
    """Return the rank distance between `value`, which must occur in `values`, and `quantile`."""
    values = sorted(values)
    min_rank = bisect_left(values, value - 1e-12) + 1
    max_rank = bisect_right(values, value + 1e-12)
    assert min_rank <= max_rank
    return max(min_rank - quantile * len(values), quantile * len(values) - max_rank, 0)


def create_snapshots_df(spark, charts):
    rows = [
        (f"{i:03}", {"ts": list(range(59)), "price": chart})
        for i, chart in enumerate(charts)
    ]
    return create_df(spark, SNAPSHOTS_SCHEMA, rows)


@pytest.mark.usefixtures("as_if_large")
def test_similarity_quantiles(spark, market):
    scores = brute_force.scores_by_symbol(market)
    actual = collect_sorted_rows(matching.approx_similarity_quantiles(spark, market))
    assert [row[:3] for row in actual] == [
        (symb, pct, len(symbol_scores))
        for symb, symbol_scores in scores.items()
        for pct in (10, 50, 90, 99)
    ]
    for symb, pct, count, similarity in actual:
        assert (
            rank_error(similarity, scores[symb].values(), pct / 100)
            <= 0.005 * count + 1
        )


@pytest.mark.usefixtures("as_if_large")
def test_frequent_shapes(spark, market):
    symbols_by_shape = defaultdict(list)
    for (symb, _), scaled in brute_force.scaled_windows(market).items():
        shape = "".join(
            "abcdd"[int(scaled[pos] * 4)] for pos in (0, 12, 23, 35, 46, 58)
        )
        symbols_by_shape[shape].append(symb)
    total_windows = sum(map(len, symbols_by_shape.values()))
    assert collect_sorted_rows(
        discovery.approx_frequent_shapes(spark, market)
    ) == sorted(
        (shape, len(symbols), len(set(symbols)))
        for shape, symbols in symbols_by_shape.items()
        if len(symbols) >= 0.005 * total_windows
    )


def test_feed_delays(spark, market):
    query = """
        SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS start,
          count(DISTINCT symb) AS symbols,
          list((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS delays
        FROM (SELECT DISTINCT * FROM ticks WHERE symb IS NOT NULL AND ts IS NOT NULL)
        GROUP BY start ORDER BY start
    """
    actual = sorted(bars.approx_feed_delays(spark, market).collect())
    for row, expected in zip(actual, run_sql(query, market).to_pylist(), strict=True):
        delays = expected["delays"]
        assert row[:3] == (expected["start"], len(delays), expected["symbols"])
        assert row.max_delay == max(delays)
        assert rank_error(row.median_delay, delays, 0.5) <= 1
        assert rank_error(row.p99_delay, delays, 0.99) <= 1


def test_significance_matches_independent_permutation_test(spark, market, request):
    actual = collect_sorted_rows(matching.match_significance(spark, market))
    series = brute_force.load_bars_by_symbol(market)
    rng = random.Random(5)
    assert [row[0] for row in actual] == list(brute_force.scores_by_symbol(market))
    for symb, similarity, p_value in actual:
        prices, scores = series[symb], brute_force.score_past_windows(series[symb])
        price_changes = np.diff(prices[-59:]).tolist()
        permuted_charts = [
            np.cumsum([prices[-59], *rng.sample(price_changes, 58)])
            for _ in range(1500)
        ]
        past_windows = [prices[start : start + 59] for start in scores]
        null_distribution = brute_force.correlations(permuted_charts, past_windows).max(
            axis=1
        )
        assert similarity == pytest.approx(max(scores.values()), abs=1e-12)
        assert p_value == pytest.approx(
            np.mean(null_distribution >= similarity), abs=0.1
        )
    request.getfixturevalue("as_if_large")
    assert collect_sorted_rows(matching.match_significance(spark, market)) == actual


@pytest.mark.usefixtures("as_if_large")
def test_market_match_handles_edge_case_rows(spark, market):
    series = brute_force.load_bars_by_symbol(market)
    live_windows = {
        s: p[-59:]
        for s, p in series.items()
        if len(p) >= 59 and brute_force.min_max_scale(p[-59:])
    }
    actual = approx_market_match(spark, market).collect()
    assert sorted(row.symb for row in actual) == sorted(live_windows)
    for row in actual:
        scores = {
            (other_symb, start): brute_force.similarity(live_windows[row.symb], window)
            or -1
            for other_symb in series.keys() - {row.symb}
            for start, window in enumerate(
                brute_force.windows(series[other_symb][:-59])
            )
        }
        assert row.similarity == pytest.approx(
            scores[row.match_symb, row.start_idx], abs=1e-12
        )
        assert row.similarity >= max(scores.values()) - 0.03


def test_market_match_stays_within_tolerance_when_most_cells_are_pruned(spark):
    rng = random.Random(2)
    series = {f"S{i:03}": random_walk(rng, 135) for i in range(150)}
    actual = collect_sorted_rows(
        market_matches(create_series(spark, **series)), "symb", "similarity"
    )
    past_windows = [
        window
        for prices in series.values()
        for window in brute_force.windows(prices[:-59])
    ]
    scores = brute_force.correlations(
        [prices[-59:] for prices in series.values()], past_windows
    )
    best_by_symbol = scores.reshape(150, 150, -1).max(axis=2)
    np.fill_diagonal(best_by_symbol, -1)
    errors = best_by_symbol.max(axis=1) - [similarity for _, similarity in actual]
    assert np.mean(errors <= 0.03) >= 0.95


@pytest.mark.parametrize(("aim", "recall"), [(0.98, 0.97), (0.0, 0.4)])
def test_lookalikes_return_five_neighbours_and_meet_minimum_recall(spark, aim, recall):
    rng = random.Random(3)
    charts = [random_walk(rng, 59) for _ in range(400)]
    scores = brute_force.correlations(charts, charts)
    np.fill_diagonal(scores, -2)
    snapshots_df = create_snapshots_df(spark, [*charts, [7.0] * 59])
    actual = collect_sorted_rows(lookalikes(snapshots_df, recall=aim))
    assert [row[:2] for row in actual] == [
        (f"{i:03}", rank) for i in range(400) for rank in range(1, 6)
    ]
    actual_scores = np.reshape([row[3] for row in actual], (400, 5))
    assert actual_scores.ravel() == pytest.approx(
        [scores[int(row[0]), int(row[2])] for row in actual]
    )
    assert (np.diff(actual_scores) <= 0).all()
    assert np.mean(actual_scores >= np.sort(scores)[:, [-5]] - 1e-12) >= recall


def generate_autoregressive_charts(ar_coefficient, num_symbols, num_bars):
    """Generate AR(1) price series, from random walks (coefficient 1) to white noise (0)."""
    charts = np.random.default_rng(6).normal(size=(num_symbols, num_bars))
    for bar_idx in range(1, num_bars):
        charts[:, bar_idx] += ar_coefficient * charts[:, bar_idx - 1]
    return charts + 100


def normalize_rows(rows):
    centred = rows - rows.mean(axis=-1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=-1, keepdims=True)


@pytest.mark.parametrize("memory", [1.0, 0.5, 0.0])
def test_lookalikes_and_market_matches_meet_error_bounds_at_scale(spark, memory):
    charts = generate_autoregressive_charts(memory, 4000, 121)
    live_windows = normalize_rows(charts[:, -59:])

    def score_against_other_symbols(start):
        scores = live_windows @ normalize_rows(charts[:, start : start + 59]).T
        np.fill_diagonal(scores, -1)
        return scores

    fifth_best_scores = np.partition(score_against_other_symbols(62), -5)[:, -5]
    actual = collect_sorted_rows(
        lookalikes(create_snapshots_df(spark, charts[:, -59:].tolist())),
        "symb",
        "similarity",
    )
    assert len(actual) == 5 * 4000
    assert (
        np.mean(
            [score >= fifth_best_scores[int(symb)] - 1e-5 for symb, score in actual]
        )
        >= 0.95
    )

    best_scores = np.max(
        [score_against_other_symbols(start).max(axis=1) for start in range(4)], axis=0
    )
    series = create_series(spark, **{str(i): chart for i, chart in enumerate(charts)})
    actual = collect_sorted_rows(market_matches(series), "symb", "similarity")
    assert len(actual) == 4000
    assert (
        np.mean([score >= best_scores[int(symb)] - 0.03 for symb, score in actual])
        >= 0.95
    )


def test_lookalikes_with_few_symbols(spark):
    rng = random.Random(4)
    charts = [random_walk(rng, 59) for _ in range(3)]
    assert lookalikes(create_snapshots_df(spark, charts)).count() == 6
    assert lookalikes(create_snapshots_df(spark, charts[:1])).count() == 0


def test_live_lookalikes_exclude_flat_charts(spark, market):
    actual = approx_live_lookalikes(spark, market).collect()
    non_flat_symbols = ["HOT", "ECHO", "LOOP", "HALT", "NEW", "TINY"]
    assert Counter(row.symb for row in actual) == dict.fromkeys(non_flat_symbols, 5)
    assert Counter(row.match_symb for row in actual) == dict.fromkeys(
        non_flat_symbols, 5
    )
