"""Check that a saved index preserves all scaled values using fewer than 32 bits per value."""

import numpy as np

from chartrhyme.operators.index import WindowIndex
from tests import brute_force
from tests.support import collect_sorted_rows, create_series


def test_saved_index_compresses_scaled_values_losslessly(spark, tmp_path):
    prices = np.random.default_rng(1).random(2000).cumsum().tolist()
    index = WindowIndex.build(create_series(spark, A=prices), str(tmp_path))
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert stored_bytes < 0.9 * index.scaled_bytes()
    assert collect_sorted_rows(index.scaled_windows(), "start_idx", "scaled") == [
        (start, brute_force.min_max_scale(window))
        for start, window in enumerate(brute_force.windows(prices))
    ]
