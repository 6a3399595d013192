"""Search for hand-drawn chart shapes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, forall, lit, pmod, sequence

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.columns import score_sort_order, is_finite
from chartrhyme.operators.probes import probe_blocks, snapshot_blocks
from chartrhyme.operators.series import Series
from chartrhyme.operators.skew import top_per_key

_PATTERNS_PER_PAGE = 256


def _match_patterns(blocks: DataFrame, patterns: DataFrame, size: int) -> DataFrame:
    """Find the best window per block for each pattern with exactly `size` finite points.

    Patterns are hashed into pages, and each block is scored against one page at a time.
    """
    all_finite = forall("points", lambda point: point.isNotNull() & is_finite(point))
    valid_patterns = patterns.filter((F.size("points") == size) & all_finite)
    num_pages = max(math.ceil(valid_patterns.count() / _PATTERNS_PER_PAGE), 1)
    probes = valid_patterns.select(
        pmod(F.hash("pattern_id"), num_pages).alias("page"),
        "pattern_id",
        "pattern_name",
        col("points").alias("shape"),
    )
    replicated_blocks = blocks.withColumn(
        "page", explode(sequence(lit(0), lit(num_pages - 1)))
    )
    return probe_blocks(replicated_blocks, probes, ["page"])


def scan_history(
    series: Series, patterns: DataFrame, size: int = RT_SIZE, count: int = 20
) -> DataFrame:
    """Return the top `count` symbols per pattern, ranked by each symbol's best-matching window."""
    matches = _match_patterns(series.window_blocks(size), patterns, size)
    best_per_symbol = top_per_key(
        matches, ["pattern_id", "symb"], score_sort_order("start_idx")
    )
    top_matches = top_per_key(
        best_per_symbol, ["pattern_id"], score_sort_order("symb"), count, "match_rank"
    )
    return top_matches.select(
        "pattern_id", "match_rank", "symb", "start_ts", "end_ts", "similarity"
    )


def screen_snapshots(
    snapshots: DataFrame, patterns: DataFrame, size: int = RT_SIZE
) -> DataFrame:
    """Return the most similar pattern for each symbol's snapshot, or null if none has a score."""
    matches = _match_patterns(snapshot_blocks(snapshots), patterns, size)
    best_matches = top_per_key(matches, ["symb"], score_sort_order("pattern_id"))
    labelled = snapshots.select("symb").join(best_matches, "symb", "left")
    return labelled.select("symb", "pattern_id", "pattern_name", "similarity")
