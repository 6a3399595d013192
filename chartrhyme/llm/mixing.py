"""Mix sources to target weights using full epochs followed by weighted sampling.

Each source is first repeated for as many full epochs as fit in its target size. To fill the
remainder, each document gets an exponentially distributed key divided by its quality weight, and
documents are selected in key order until their cumulative size reaches the remainder (Efraimidis
and Spirakis, "Weighted Random Sampling with a Reservoir", 2006). Keys are derived from a hash of
the document, so sampling is deterministic under any partitioning.

Cumulative sizes use a range-partitioned sort with per-partition subtotals, which spreads a large
source over many tasks. This yields one cutoff key per source; texts are never sorted or grouped by
source.

A null source is treated as a separate source. A null or empty text has size 0. Documents with a
null, NaN or non-positive quality weight are sampled last. Duplicate rows share a key, so they are
selected or dropped together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    nvl,
    octet_length,
    regexp_count,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from chartrhyme.llm.corpus import WORD_PATTERN, broadcast_if_small, store, text_or_empty
from chartrhyme.operators.skew import repartition_small_input

MAX_EPOCHS = 3.0
_MIN_QUALITY = 1e-12


def word_count() -> Column:
    """Return the word count, the default measure of document size."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def prose_quality() -> Column:
    """Return the default quality weight: 1 for plain prose, lower as the symbol ratio grows."""
    symbol_count = regexp_count(text_or_empty(), lit(r"[#*$%&|<>^~{}\\!]"))
    return 1 / (1 + 50.0 * symbol_count / (octet_length(text_or_empty()) + 1))


def _range_partition_with_sums(
    df: DataFrame, group_col: str, order_col: str, value_col: str
) -> tuple[DataFrame, DataFrame]:
    """Range-partition the rows and sum `value_col` by group and partition.

    Returns the rows with their partition ID in `part`, and a table of subtotals with `part_sum`
    and `sum_before`, the sum over the group's preceding partitions.
    """
    partitioned = store(
        df.repartitionByRange(group_col, order_col).withColumn(
            "part", spark_partition_id()
        )
    )
    sums = partitioned.groupBy(group_col, "part").agg(
        F.sum(value_col).alias("part_sum")
    )
    running_sum = F.sum("part_sum").over(Window.partitionBy(group_col).orderBy("part"))
    return partitioned, sums.withColumn("sum_before", running_sum - col("part_sum"))


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources sorted by code point, nulls last."""
    sort_key = struct(col("source").isNull().alias("is_null"), "source").alias("place")
    sources = (
        docs.select("source").distinct().select("source", sort_key, lit(1).alias("one"))
    )
    partitioned, offsets = _range_partition_with_sums(sources, "one", "place", "one")
    local_rank = row_number().over(Window.partitionBy("part").orderBy("place"))
    cycle_index = ((col("sum_before") + local_rank - 1) % len(cycle)).cast("int")
    weight = lit([float(value) for value in cycle])[cycle_index].alias("weight")
    return partitioned.join(offsets, ["one", "part"]).select("source", weight)


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    weight = col("weight")
    cap = max_epochs * col("source_size")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = scale * weight > cap
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(scale * weight, cap))
        scale = max(scale, (budget_share * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _sampling_cutoffs(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each source's cutoff key, at which the cumulative size reaches `remainder`.

    The cutoff is inclusive if that leaves the total at least as close to the remainder. Only the
    partition in which the total crosses the remainder needs a row-level running sum.
    """
    partitioned, sums = _range_partition_with_sums(
        draws.select("origin", "key", "size"), "origin", "key", "size"
    )
    remaining = (col("remainder") - col("sum_before")).alias("wanted")
    cutoff_partitions = sums.join(quotas, "origin").filter(
        (remaining > 0) & (remaining <= col("part_sum"))
    )
    candidates = partitioned.join(
        _store_source_lookup(cutoff_partitions.select("origin", "part", remaining)),
        ["origin", "part"],
    )

    key_window = Window.partitionBy("origin", "part").orderBy("key")
    tied_size = F.sum("size").over(
        key_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    excess = F.sum("size").over(key_window) - col("wanted")
    return (
        candidates.select(
            "origin", "key", tied_size.alias("tied"), excess.alias("excess")
        )
        .filter("excess >= 0 AND excess < tied")
        .selectExpr("origin", "key AS cutoff", "2 * excess <= tied AS takes_cutoff")
        .distinct()
    )


def _store_source_lookup(df: DataFrame) -> DataFrame:
    name_bytes = nvl(octet_length("origin.source"), lit(0))
    return broadcast_if_small(store(df), 96 + name_bytes)


def _copy_count(key: Column, plan: Column) -> Column:
    is_sampled = (key < plan.cutoff) | ((key == plan.cutoff) & plan.takes_cutoff)
    return plan.epochs + when(is_sampled, 1).otherwise(0)


@dataclass(frozen=True)
class SourceMix:
    """The result of `mix_sources`: a sampling key per document and a sampling plan per source."""

    docs: DataFrame
    key: Column
    draws: DataFrame
    plans: DataFrame

    def allocation(self) -> DataFrame:
        """Return each document's `size`, source size and target, `copies` and total size `taken`."""
        copies = _copy_count(col("key"), col("plan"))
        return self.draws.join(self.plans, "origin").select(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with one row per document copy, numbered from 0 in `epoch`.

        If that column already exists, it is preserved and underscores are appended to the new name.
        """
        epoch_col = "epoch"
        while epoch_col in map(str.lower, self.docs.columns):
            epoch_col += "_"
        plan_col = "_" * max(map(len, self.docs.columns)) + "plan"
        plans = self.plans.select(struct("origin", "plan").alias(plan_col))
        joined = self.docs.join(plans, _source_join_key() == col(plan_col).origin)
        placeholders = array_repeat(
            lit(0), _copy_count(self.key, col(plan_col).plan).cast("int")
        )
        return joined.withColumn(
            epoch_col, explode(transform(placeholders, lambda _, i: i))
        ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> SourceMix:
    """Plan a mix of `budget_share` times the corpus size from documents with a `source` column.

    `weights` has `source` and `weight` columns. Weights of duplicate sources are summed, and a
    source with a missing or non-positive weight is excluded. Each target is capped at `max_epochs`
    times the source's size and is met to within half a document. `size` and `quality` are
    expressions over the documents, defaulting to `word_count` and `prose_quality`.
    """
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    quality = (prose_quality() if quality is None else quality).cast("double")
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 12)
    clamped_quality = greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY))
    key = -log((hash_bits + 0.5) / 2**52) / clamped_quality
    draw_cols = "doc_id", _source_join_key(), size.alias("size"), key.alias("key")
    draws = store(repartition_small_input(docs).select(*draw_cols))

    clamped_weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    source_sizes = draws.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum(clamped_weight).alias("weight")
    )
    sources = store(
        source_sizes.join(source_weights, "origin", "left").fillna(0.0, "weight")
    )
    epochs = floor(col("target") / greatest("source_size", lit(1)))
    quotas = _allocate_budget(sources, budget_share, max_epochs).withColumns(
        {"epochs": epochs, "remainder": col("target") - epochs * col("source_size")}
    )

    plan = struct("source_size", "target", "epochs", "cutoff", "takes_cutoff").alias(
        "plan"
    )
    plans = quotas.join(_sampling_cutoffs(draws, quotas), "origin", "left").select(
        "origin", plan
    )
    return SourceMix(docs, key, draws, _store_source_lookup(plans))
