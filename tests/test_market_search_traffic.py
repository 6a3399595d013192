"""Check that the market-wide search shuffles each window vector once and never stores it."""

import numpy as np

from chartrhyme.operators import neighbours
from tests.support import collect_sorted_rows, create_series
from tests.traffic import traffic


def create_random_walk_series(spark, num_symbols, num_bars):
    rng = np.random.default_rng(4)
    return create_series(
        spark,
        **{f"S{n}": rng.normal(size=num_bars).cumsum() for n in range(num_symbols)},
    )


def test_window_vectors_are_shuffled_once_and_never_written(spark):
    series = create_random_walk_series(spark, 20, 1117)
    vector_bytes = 20 * 1000 * 59 * 2
    with traffic(spark) as io_metrics:
        assert len(neighbours.market_matches(series).collect()) == 20
    assert vector_bytes < io_metrics.shuffled_bytes < 1.5 * vector_bytes
    assert io_metrics.written_bytes < 0.25 * vector_bytes


def test_matches_are_independent_of_partition_and_batch_sizes(spark, monkeypatch):
    series = create_random_walk_series(spark, 20, 217)
    expected = collect_sorted_rows(neighbours.market_matches(series))
    limits = {"PASS": 300, "PIECE": 8, "ROW": 16, "TASK": 400}
    for name, limit in limits.items():
        monkeypatch.setattr(neighbours, f"_WINDOWS_PER_{name}", limit)
    monkeypatch.setattr(neighbours, "_PROBES_PER_PACK", 2)
    assert collect_sorted_rows(neighbours.market_matches(series)) == expected
