"""Native Spark column expressions for prices, scaled values and scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    expr,
    floor,
    lit,
    try_divide,
    try_element_at,
)

from chartrhyme.functions.shapes import SCALE_STEPS, TIE_DECIMALS


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Spark sorts NaN above infinity, so one test excludes both."""
    return F.abs(value) < math.inf


def is_valid_price(price: Column) -> Column:
    """Check that a price is positive and finite. Supports Parquet predicate pushdown."""
    return (price > 0) & (price < math.inf)


def array_range(values: Column) -> Column:
    """Return the maximum minus the minimum of an array."""
    return array_max(values) - array_min(values)


def min_max_scale(value: Column, min_value: Column, value_range: Column) -> Column:
    """Min-max scale a value and truncate it to six decimals; null if the range is zero."""
    return floor(try_divide(value - min_value, value_range) * SCALE_STEPS) / SCALE_STEPS


def round_score(score: str) -> Column:
    """Round a score column to the precision used for ranking and threshold comparisons."""
    return expr(f"rint({score} * 1e{TIE_DECIMALS}) / 1e{TIE_DECIMALS}")


def score_sort_order(*tie_breakers: str, score: str = "similarity") -> list[Column]:
    """Return the sort keys for matches: score descending with nulls last, then the tie breakers."""
    return [round_score(score).desc_nulls_last(), *map(col, tie_breakers)]


def array_first(array_col: str) -> Column:
    """Return the first element of an array column."""
    return try_element_at(array_col, lit(1))


def array_last(array_col: str) -> Column:
    """Return the last element of an array column."""
    return try_element_at(array_col, lit(-1))


def array_slice(array_col: str, start: int | str, length: int | str) -> Column:
    """Return up to `length` elements from the 0-based `start`; both may be SQL expressions."""
    return expr(f"slice({array_col}, int({start}) + 1, int({length}))")
