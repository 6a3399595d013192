"""Ranking, packing and join operators that stay parallel under key skew."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)

from chartrhyme.session import file_count, grouping_tasks, input_bytes, task_count
from chartrhyme.sources.scratch import materialize

BROADCAST_SETTING = "spark.chartrhyme.maxBroadcastProbeBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_PROBES_PER_PACK = 512
_PROBE_BYTES_PER_TASK = 8 * 1024 * 1024
_MAX_SPLIT_KEYS = 20_000
_REPARTITION_BYTES_PER_CORE = 16 * 1024 * 1024


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input with fewer files than cores, ahead of expensive per-row work.

    A large input is returned unchanged: its scan is split into enough tasks without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_parallel = (
        file_count(df) >= cores
        or input_bytes(df) >= cores * _REPARTITION_BYTES_PER_CORE
    )
    return df if is_parallel else df.repartition(cores)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Keep the top `limit` rows per key, adding a 1-based row number column if `rank` names one.

    Spark applies the limit map-side before the shuffle, but only for limits under a threshold.
    Larger limits use a salted first pass instead.
    """

    def apply_limit(candidates: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt).orderBy(*order)
        )
        return candidates.withColumn("_rank", row_number).filter(col("_rank") <= limit)

    if limit >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = apply_limit(df, pmod(xxhash64(*df.columns), task_count(df))).drop("_rank")
    ranked = apply_limit(df)
    return ranked.withColumnRenamed("_rank", rank) if rank else ranked.drop("_rank")


def pack_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    limit: int,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Sort and pack each key's consecutive rows into arrays of at most `limit` elements.

    Range partitioning gives a hot key tasks in proportion to its row count. Each output row has
    the keys, one array per field, `run_size`, and its sort position: partition ID `part` and row
    number `row`. Range bounds are sampled, so the result is materialized to keep them stable.
    `condense` is applied after rows with equal keys and order are co-located in one partition.
    """

    # `collect_list` would reshuffle the sorted rows; Arrow only adds list offsets over them.
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        row_offset = 0
        for batch in batches:
            is_start = np.arange(len(batch)) % limit == 0
            for key in keys:
                key_changed = pc.not_equal(batch[key][1:], batch[key][:-1]).fill_null(
                    True
                )
                is_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(is_start)
            offsets = np.append(starts, len(batch)).astype(np.int32)
            run_keys = batch.select(keys).take(starts)
            run_metadata = (
                np.full(len(starts), partition_id),
                row_offset + starts,
                np.diff(offsets),
            )
            arrays = (pa.ListArray.from_arrays(offsets, batch[name]) for name in fields)
            yield pa.record_batch(
                [*run_keys.columns, *run_metadata, *arrays], output_cols
            )
            row_offset += len(batch)

    template = df.selectExpr(
        *keys,
        "0L AS part",
        "0L AS row",
        "0 AS run_size",
        *(f"array({f}) AS {f}" for f in fields),
    )
    output_cols = template.columns
    num_tasks = grouping_tasks(df)
    sort_cols = (*keys, *order)
    partitioned = (
        df.repartitionByRange(num_tasks, *sort_cols)
        if num_tasks
        else df.repartitionByRange(*sort_cols)
    )
    sorted_df = condense(partitioned).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.select(*keys, *fields).mapInArrow(pack_batches, template.schema)
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join to `lookup`, allowing AQE to split hot keys.

    AQE only splits skewed joins that read directly from two shuffles. A lookup that was just
    aggregated on the join keys does not qualify, so it is rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cell: tuple[int, int],
    cells_per_task: int = 4,
    least_tasks: int = 1,
) -> DataFrame:
    """Perform a many-to-many inner join, salting each hot key across a grid of tasks.

    AQE detects skew by input size and misses keys with a large output. Here, a key with more than
    `cell` rows on one side is salted on that side and replicated across the other side's salt
    buckets, so every pair is joined exactly once. Both inputs are read twice, first for their keys.
    Raising `cells_per_task` improves load balancing at the cost of more replication. `least_tasks`
    sets a minimum task count for inputs larger than their files suggest, without extra replication.
    """
    num_tasks = task_count(left, right)
    grids = _grid_sizes(left, right, keys, cell, cells=cells_per_task * num_tasks)
    join_keys = list(keys) if grids is None else [*keys, "_left", "_right"]

    def distribute(df: DataFrame, salt_col: str, other_col: str) -> DataFrame:
        if grids is not None:
            salt = pmod(xxhash64(*df.columns), col(salt_col))
            df = (
                df.join(broadcast(grids), list(keys), "left")
                .withColumn(salt_col, coalesce(salt, lit(0)))
                .withColumn(
                    other_col, explode(sequence(lit(0), nvl(other_col, lit(1)) - 1))
                )
            )
        return df.repartition(max(num_tasks, least_tasks), *join_keys).hint("merge")

    joined = distribute(left, "_left", "_right").join(
        distribute(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left", "_right")


def _grid_sizes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cell: tuple[int, int],
    cells: int,
) -> DataFrame | None:
    """Return salt bucket counts for the keys with the most pairs, or None if none need splitting.

    A hot key is split even if it is missing from the other side, since its rows are still shuffled.
    The result size is bounded: any key dropped by the limit has under 1/20,000 of all pairs.
    """
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    sizes = tagged_keys.groupBy(*keys).agg(
        greatest(ceil(count_if("is_left") / cell[0]), lit(1)).alias("rows"),
        greatest(ceil(count_if(~col("is_left")) / cell[1]), lit(1)).alias("columns"),
    )
    grid_rows = col("rows")
    grid_cols = col("columns")
    left_buckets = least(
        grid_rows, lit(cells), ceil(sqrt(cells * grid_rows / grid_cols))
    )
    right_buckets = least(grid_cols, ceil(cells / left_buckets))
    grids = (
        sizes.filter(grid_rows.cast("double") * grid_cols > 1)
        .orderBy((grid_rows.cast("double") * grid_cols).desc())
        .limit(_MAX_SPLIT_KEYS)
        .select(*keys, left_buckets.alias("_left"), right_buckets.alias("_right"))
        .toArrow()
    )
    return left.sparkSession.createDataFrame(grids) if grids.num_rows else None


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a probe broadcast in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def probe_bytes(probes: DataFrame) -> Column:
    """Estimate the in-memory size of each probe in bytes."""
    strings = concat_ws(
        "", *(name for name, dtype in probes.dtypes if dtype == "string")
    )
    return 8 * (size("shape") + 2 * len(probes.columns)) + octet_length(strings)


def attach_probes(
    blocks: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each block to the probes that share its keys, as a bounded-size array `probes`.

    A probe is a row with the query prices in `shape`; `probes` must be cheap to read twice. Each
    key's probes are batched, and a grid join produces one row per block and batch. If the probes'
    measured size is within `BROADCAST_SETTING`, probes of keys with a single batch are broadcast
    instead, which avoids shuffling their blocks.
    """
    keys, limit, row_bytes = (
        list(keys),
        broadcast_limit(blocks.sparkSession),
        probe_bytes(probes),
    )
    sizes = probes.groupBy(*keys).agg(
        F.sum(row_bytes).alias("bytes"),
        (count("*") > _PROBES_PER_PACK).alias("is_busy"),
    )
    total_bytes, has_hot_keys = sizes.agg(F.sum("bytes"), F.max("is_busy")).first()

    def salted_join(blocks_df: DataFrame, probes_df: DataFrame) -> DataFrame:
        salted = probes_df.withColumn("salt", xxhash64("probes"))
        batches = pack_runs(salted, keys, ["salt"], ["probes"], _PROBES_PER_PACK)
        min_tasks = total_bytes // _PROBE_BYTES_PER_TASK
        return grid_join(
            blocks_df,
            batches.select(*keys, "probes"),
            keys,
            (16, 2),
            least_tasks=min_tasks,
        )

    def broadcast_join(probes_df: DataFrame) -> DataFrame:
        batches = probes_df.groupBy(*keys).agg(collect_list("probes").alias("probes"))
        return blocks.join(broadcast(batches), keys)

    payload_cols = [name for name in probes.columns if name not in keys]
    keyed = probes.select(*keys, struct(*payload_cols).alias("probes"))
    if (total_bytes or 0) > limit:
        return salted_join(blocks, keyed)
    if not has_hot_keys:
        return broadcast_join(keyed)
    hot_keys = broadcast(materialize(sizes.filter("is_busy").select(*keys)))
    hot_blocks = salted_join(
        materialize(blocks.join(hot_keys, keys, "semi")),
        keyed.join(hot_keys, keys, "semi"),
    )
    return broadcast_join(keyed.join(hot_keys, keys, "anti")).unionByName(hot_blocks)
