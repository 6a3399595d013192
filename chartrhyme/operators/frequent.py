"""Find the most frequent discretized chart shapes across the market."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    hll_sketch_agg,
    hll_sketch_estimate,
    lpad,
    translate,
    xxhash64,
)

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.blockwise import TableBatches, block_function, explode_table
from chartrhyme.functions.shapes import SCALE_STEPS, ScaledWindows
from chartrhyme.operators.series import Series
from chartrhyme.sources.scratch import materialize

_LETTERS = "abcd"


@block_function(code="long", occurrences="long")
def _count_codes(
    prices: np.ndarray, *, size: int, positions: Sequence[int]
) -> TableBatches:
    """Count a block's non-flat windows by shape, encoded as a number with a digit per position."""
    windows = ScaledWindows.sliding(prices, size)
    base = len(_LETTERS)
    steps = windows.steps[np.ix_(windows.varying(), positions)]
    digits = np.minimum(steps * base // SCALE_STEPS, base - 1).astype(int)
    yield np.unique(
        digits @ base ** np.arange(len(positions))[::-1], return_counts=True
    )


def frequent_shapes(
    series: Series,
    size: int = RT_SIZE,
    num_letters: int = 6,
    min_support: float = 0.005,
) -> DataFrame:
    """Count windows and symbols for shapes that make up at least `min_support` of non-flat windows.

    A shape encodes `num_letters` evenly spaced bars, from `a` for the lowest quarter of the
    window's range to `d` for the highest. Window counts are exact; symbol counts are HLL estimates.
    """
    positions = np.rint(np.linspace(0, size - 1, num_letters)).astype(int)
    codes = _count_codes("price", size=size, positions=positions)
    counts = explode_table(series.window_blocks(size), codes)
    shapes = materialize(
        counts.groupBy("code").agg(
            F.sum("occurrences").alias("window_count"),
            hll_sketch_estimate(hll_sketch_agg(xxhash64("symb"))).alias("symbol_count"),
        )
    )
    support = col("window_count") / shapes.agg(F.sum("window_count")).scalar()
    digits = lpad(conv("code", 10, len(_LETTERS)), num_letters, "0")
    return shapes.filter(support >= min_support).select(
        translate(digits, "0123", _LETTERS).alias("shape"),
        "window_count",
        "symbol_count",
    )
