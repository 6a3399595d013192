"""Find an approximate best match for each symbol directly from raw minute bars.

An exact search spends most of its time cleaning and indexing bars and splitting them into blocks.
Screening is cheap enough per window that a series of moderate length can skip those stages: a
single shuffle collects its raw bars into one row, where they are sorted, cleaned and screened.
Only symbols above a row count threshold go through `Series` and are distributed across tasks.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.blockwise import TableBatches, block_function, explode_table
from chartrhyme.functions.scoring import best_by_screening, screened_scores
from chartrhyme.functions.shapes import best_position
from chartrhyme.operators.bars import clean_bars, is_valid_record
from chartrhyme.operators.search import best_self_match
from chartrhyme.operators.series import Series
from chartrhyme.sources.scratch import materialize

MAX_UNSPLIT_ROWS = 100_000
"""Maximum number of raw bars per symbol to collect into a single row (2.4 MB)."""


@block_function(start_idx="long", first_row="int", last_row="int", similarity="double")
def _screen_raw(
    times: np.ndarray, bar_ids: np.ndarray, prices: np.ndarray, *, size: int
) -> TableBatches:
    """Yield the approximate best window in unsorted bars, with its first and last input indices."""
    order = np.lexsort((bar_ids, times))
    deduped_idx = order[np.append(times[order[1:]] != times[order[:-1]], True)]
    if len(deduped_idx) >= 2 * size:
        scores = screened_scores(
            prices[deduped_idx[:-size]], prices[deduped_idx[-size:]]
        )
        start = best_position(scores)
        yield start, deduped_idx[start], deduped_idx[start + size - 1], scores[start]


def _screen_unsplit_series(bars: DataFrame, size: int) -> DataFrame:
    bar_array = collect_list(struct("ts", "bar_id", "price")).alias("raw")
    packed = bars.groupBy("symb").agg(bar_array)
    matches = explode_table(
        packed, _screen_raw("raw.ts", "raw.bar_id", "raw.price", size=size)
    )
    bound_exprs = "raw[first_row].ts AS start_ts", "raw[last_row].ts AS end_ts"
    return matches.selectExpr("symb", "start_idx", *bound_exprs, "similarity")


def approx_best_matches(
    minute_bars: DataFrame, size: int = RT_SIZE, max_whole_rows: int = MAX_UNSPLIT_ROWS
) -> DataFrame:
    """Return `start_idx`, `start_ts`, `end_ts` and exact `similarity` of a past window per symbol.

    Bars are cleaned by the same rules as `clean_bars`. The window with the highest raw price
    correlation is selected, which differs from similarity only by the truncation of scaled values.
    Symbols without a scored window are omitted.
    """
    if size < 2:
        raise ValueError(f"a window needs at least 2 bars, not {size}")
    counts = minute_bars.filter(col("symb").isNotNull()).groupBy("symb").count()
    large_symbols = materialize(
        counts.filter(col("count") > max_whole_rows).select("symb")
    )
    valid_bars = minute_bars.filter(is_valid_record())
    if large_symbols.isEmpty():
        return _screen_unsplit_series(valid_bars, size)
    matches = _screen_unsplit_series(
        valid_bars.join(large_symbols, "symb", "anti"), size
    )
    series = Series.from_bars(
        valid_bars.join(large_symbols, "symb", "semi"), condense=clean_bars
    )
    return matches.union(
        best_self_match(series, size, best_by_screening).select(*matches.columns)
    )
