"""Shared corpus utilities for reading text, materializing intermediate data and joining results."""

import unicodedata
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartrhyme.operators.skew import repartition_small_input
from chartrhyme.sources.catalog import write_table
from chartrhyme.sources.scratch import scratch_folder, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
KEY = ("doc_id", "text_hash")

BROADCAST_SETTING = "spark.chartrhyme.llm.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICE_BYTES = 1 << 19


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions for a document's `KEY`."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias(KEY[1]),
    ]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` (empty if null), repartitioning small inputs to use all cores."""
    return repartition_small_input(
        docs.select(key_columns()[0], text_or_empty().alias("text"))
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select texts as in `select_texts`, including all `KEY` columns."""
    return select_texts(docs).select(*key_columns(), "text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`, regardless of optimizer rewrites."""
    return transform(array(value), lambda x: body(x))[0]


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame to a shared scratch table and clean up upstream shuffle files."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_table(df, folder or scratch_folder(spark), "rows")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def store_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return store(build_df(), folder)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Mark a materialized table for broadcast if its size estimate fits `BROADCAST_SETTING`."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.agg(F.sum(lit(row_bytes).cast("long"))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


def join_by_key(docs: DataFrame, results: DataFrame, how: str) -> tuple[DataFrame, str]:
    """Join documents to results on `KEY`.

    The result columns are nested in one struct, uniquely named to avoid collisions with document
    columns. Returns the joined DataFrame and the name of that struct column.
    """
    struct_name = f"result_{uuid.uuid4().hex}"
    doc_id, text_hash = key_columns()
    condition = doc_id.eqNullSafe(col(f"{struct_name}.doc_id")) & (
        text_hash == col(f"{struct_name}.text_hash")
    )
    return (
        docs.join(results.select(struct("*").alias(struct_name)), condition, how),
        struct_name,
    )


def anti_join_by_key(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose `KEY` is not in `exclusions`."""
    return join_by_key(
        docs, broadcast_if_small(store(exclusions.select(*KEY))), "left_anti"
    )[0]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply `func`, which returns the columns of `schema`, to size-limited slices of each batch.

    A slice holds at most `slice_bytes` of the column `sized_by` plus one row, so task memory usage
    depends on the longest text rather than the Arrow batch size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[sized_by]).to_numpy()
            slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield record_batch(func(batch.slice(start, end - start)), arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and each text's offsets into it.

    A word is a maximal run of characters other than the ASCII `separators`.
    """
    data, text_offsets = byte_view(pc.ascii_lower(texts))
    in_word = np.isin(np.arange(256), list(separators), invert=True).take(data)
    may_start = np.append(True, ~in_word)
    may_start[text_offsets] = True
    is_start = in_word & may_start[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    return words, np.searchsorted(np.flatnonzero(is_start), text_offsets)


class Chunks(NamedTuple):
    """Dictionary-encoded chunks. `numbers[bounds[i]:bounds[i+1]]` indexes `distinct` for text i."""

    distinct: list[str]
    numbers: np.ndarray
    bounds: np.ndarray


def split_chunks(
    data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
) -> Chunks:
    """Split a `byte_view` at the given offsets, deduplicating chunks so each is processed once."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[split_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Chunks(
        distinct,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )


def case_folding_table(categories: str) -> np.ndarray:
    """Map each 16-bit code point to lowercase, or to 0 if its Unicode major category is unlisted."""
    characters = map(chr, range(0x10000))
    folded = (
        ord(c.lower()[0]) * (unicodedata.category(c)[0] in categories)
        for c in characters
    )
    return np.fromiter(folded, np.uint16)


def fold(text: str, table: np.ndarray) -> np.ndarray:
    """Map the text's code points through a `case_folding_table`. Out-of-range values become 0."""
    return table.take(np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip")


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
