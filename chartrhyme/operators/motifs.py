"""Self-similarity search within a series: nearest neighbours, motifs, outliers and match chains.

Finding every window's exact nearest neighbour (the matrix profile of Yeh et al., 2016) is quadratic
in the series length. The work is split into tiles (pairs of blocks) distributed over a grid of
tasks. Each tile is scored once for both of its blocks. Tasks keep a running best match across their
tiles, so they emit one candidate per window instead of every pair of windows.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    when,
)

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.blockwise import TableBatches, block_function, explode_table
from chartrhyme.functions.columns import score_sort_order, round_score
from chartrhyme.functions.shapes import (
    ScaledWindows,
    best_matches_bidirectional,
    to_ranking_scores,
)
from chartrhyme.operators.graphs import find_roots
from chartrhyme.operators.series import Series
from chartrhyme.operators.skew import grid_join, top_per_key
from chartrhyme.sources.scratch import materialize

_BLOCKS_PER_TASK_IN_MEMORY = 512


def _candidate_columns(
    query_block: pa.Scalar,
    match_block: pa.Scalar,
    match_pos: np.ndarray,
    scores: np.ndarray,
) -> dict:
    """Build the columns describing each window in `query_block` and its match in `match_block`."""
    is_missing = np.isnan(scores)
    pos = np.arange(len(scores))
    return {
        "block": pa.repeat(query_block["block"], len(pos)),
        "start_idx": query_block["first_idx"].as_py() + pos,
        "start_ts": query_block["ts"].values[: len(pos)],
        "match_idx": pa.array(
            match_block["first_idx"].as_py() + match_pos, mask=is_missing
        ),
        "match_start_ts": match_block["ts"].values.take(
            pa.array(match_pos, mask=is_missing)
        ),
        "similarity": pa.array(scores, mask=is_missing),
    }


def _merge_best_matches(current: pa.RecordBatch, new: pa.RecordBatch) -> pa.RecordBatch:
    current_scores, new_scores = (
        to_ranking_scores(batch["similarity"].to_numpy(False))
        for batch in (current, new)
    )
    is_earlier = new["match_idx"].to_numpy(False) < current["match_idx"].to_numpy(False)
    is_better = pa.array(
        (new_scores > current_scores) | ((new_scores == current_scores) & is_earlier)
    )
    return pa.record_batch(
        [pc.if_else(is_better, *pair) for pair in zip(new, current)],
        current.schema.names,
    )


def _running_best(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    size: int,
    earlier_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each non-flat window's best match across a task's (`later`, `earlier`) block pairs."""
    best_by_block: dict[tuple, pa.RecordBatch] = {}
    for *key, later, earlier in (
        tile for batch in batches for tile in zip(*batch.columns)
    ):
        blocks = later, earlier
        windows = [
            ScaledWindows.sliding(block["price"].values.to_numpy(), size)
            for block in blocks
        ]
        max_offset = later["first_idx"].as_py() - earlier["first_idx"].as_py() - size
        for side, matches in enumerate(
            best_matches_bidirectional(*windows, max_offset)[: 1 if earlier_only else 2]
        ):
            key_cols = {
                name: pa.repeat(value, len(windows[side]))
                for name, value in zip(keys, key)
            }
            candidates = pa.record_batch(
                key_cols | _candidate_columns(blocks[side], blocks[1 - side], *matches)
            )
            candidates = candidates.take(windows[side].varying())
            block_key = tuple(value.as_py() for value in (*key, blocks[side]["block"]))
            best_by_block[block_key] = (
                _merge_best_matches(best_by_block[block_key], candidates)
                if block_key in best_by_block
                else candidates
            )
        if len(best_by_block) >= _BLOCKS_PER_TASK_IN_MEMORY:
            yield pa.concat_batches(best_by_block.values())
            best_by_block.clear()
    if best_by_block:
        yield pa.concat_batches(best_by_block.values())


def nearest_neighbours(
    series: Series, size: int = RT_SIZE, earlier_only: bool = False
) -> DataFrame:
    """For each non-flat window, find the most similar non-overlapping window in the same series.

    Each row has the keys, `block`, `start_idx` and `start_ts`, plus the neighbour's `match_idx`,
    `match_start_ts` and `similarity`, which are null if the window has no neighbour.
    """
    keys = series.keys
    blocks = materialize(series.window_blocks(size))
    block_struct = struct("block", "first_idx", "ts", "price")
    join_sides = (
        blocks.select(*keys, block_struct.alias(side)) for side in ("later", "earlier")
    )
    tiles = grid_join(*join_sides, keys, cell=(2, 2)).filter(
        "earlier.block <= later.block"
    )
    output_template = blocks.selectExpr(
        *keys,
        "block",
        "0L AS start_idx",
        "get(ts, 0) AS start_ts",
        "bigint(NULL) AS match_idx",
        "get(ts, 0) AS match_start_ts",
        "double(NULL) AS similarity",
    )
    score_tiles = partial(
        _running_best, keys=keys, size=size, earlier_only=earlier_only
    )
    candidates = tiles.mapInArrow(score_tiles, output_template.schema)
    return top_per_key(candidates, [*keys, "start_idx"], score_sort_order("match_idx"))


def motifs_and_outliers(series: Series, size: int = RT_SIZE) -> DataFrame:
    """Return each series' `motif` and `outlier` windows (highest and lowest neighbour score)."""
    windows = nearest_neighbours(series, size).filter(col("similarity").isNotNull())
    score = round_score("similarity")
    extremes = [
        min_by(
            struct(lit(kind).alias("kind"), "start_ts", "match_start_ts", "similarity"),
            struct(sort_key, "start_idx"),
        )
        for kind, sort_key in (("motif", -score), ("outlier", score))
    ]
    aggregated = windows.groupBy(*series.keys).agg(array(*extremes).alias("extremes"))
    return aggregated.select(*series.keys, inline("extremes"))


@block_function(
    start_idx="long", parent_idx="long", ancestor="long", depth="int", at_root="boolean"
)
def _climb_within_block(nodes: np.ndarray, parents: np.ndarray) -> TableBatches:
    """Find ancestors in a block's sorted `nodes` by pointer jumping. A root is its own parent."""
    ancestors = parents.copy()
    depths = (parents != nodes).astype(int)
    while True:
        ancestor_pos = np.searchsorted(nodes, ancestors)
        is_in_block = ancestors >= nodes[0]
        can_jump = is_in_block & (depths[ancestor_pos] > 0)
        if not can_jump.any():
            yield nodes, parents, ancestors, depths, is_in_block
            return
        jump_pos = ancestor_pos[can_jump]
        ancestors[can_jump], depths[can_jump] = (
            ancestors[jump_pos],
            depths[can_jump] + depths[jump_pos],
        )


def match_chains(
    series: Series, size: int = RT_SIZE, threshold: float = 0.8
) -> DataFrame:
    """Follow parent links to find each non-flat window's `root_idx` and `depth`.

    A window's parent is its best match that ends before it starts, provided the score is at least
    `threshold`. Paths are compressed within each block first, so joins only resolve links that
    cross blocks.
    """
    keys = series.keys
    has_parent = round_score("similarity") >= threshold
    parent = when(has_parent, col("match_idx")).otherwise(col("start_idx"))
    links = sort_array(collect_list(struct("start_idx", parent.alias("parent"))))
    neighbours = nearest_neighbours(series, size, earlier_only=True)
    blocks = neighbours.groupBy(*keys, "block").agg(links.alias("links"))
    nodes = explode_table(
        blocks, _climb_within_block("links.start_idx", "links.parent")
    ).drop("links")
    return find_roots(nodes, keys, "start_idx").select(
        *keys,
        "start_idx",
        nullif("parent_idx", "start_idx").alias("parent_idx"),
        col("ancestor").alias("root_idx"),
        "depth",
    )
