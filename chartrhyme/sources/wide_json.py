"""The wide JSON format of history files and live messages.

One object holds one symbol's bars, with a key per time label::

    {"20240101": 10, "20240102": 12, "symb": "A"}

A payload holds one such object, an array of them, or several separated by commas or line breaks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    exists,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    ltrim,
    map_entries,
    map_from_arrays,
    map_keys,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    rtrim,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chartrhyme.functions.columns import is_finite
from chartrhyme.session import input_bytes

_TEXT_BYTES_PER_TASK = 8 * 1024 * 1024
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ARRAY_START = r"\A[ \t\r\n]*\["
_OBJECT_BEFORE_LINE_BREAK = r"\}(?=[ \t\r]*\n[ \t\r\n]*\{)"
_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
# Matches values that cannot be a serialized number, boolean, array or object.
_UNAMBIGUOUS_STRING = r"\A(?:(?!(?:true|false|Infinity)\z)\p{L}|0[0-9])"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each file under `path` as one row of `file_id` (its path) and `body`."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    # Spark's 4 MiB file open cost would otherwise create a task for every 32 small files.
    num_partitions = max(
        input_bytes(files) // _TEXT_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    return files.selectExpr("_metadata.file_path AS file_id", "value AS body").coalesce(
        num_partitions
    )


def parse_objects(array_text: Column) -> Column:
    """Parse a JSON array of objects into maps; return null unless the entire input is valid.

    `from_json` ignores anything after the first value. To detect trailing content, the input's
    hash is appended as a sentinel, which the parser reaches only if it consumes the entire input.
    Unlike structs, maps preserve duplicate keys and never hold partial results for malformed JSON.
    """
    sentinel = xxhash64(array_text).cast("string")
    with_sentinel = concat(
        lit("["), array_text, lit(',[{"symb":"'), sentinel, lit('"}]]')
    )
    parsed = from_json(
        with_sentinel, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )

    def is_fully_parsed(parts: Column) -> Column:
        parsed_sentinel = get(get(parts, 1), 0)["symb"]
        return (
            (size(parts) == 2)
            & (parsed_sentinel == sentinel)
            & forall(get(parts, 0), isnotnull)
        )

    return get(get(F.filter(array(parsed), is_fully_parsed), 0), 0)


def _as_array_text(text: Column) -> Column:
    """Normalize any layout to a JSON array; null if a newline replaces a comma inside an object."""

    def wrap_in_array(replacement: str) -> Column:
        return format_string(
            "[%s]", regexp_replace(text, _OBJECT_BEFORE_LINE_BREAK, replacement)
        )

    # A placeholder element increases the array length only at top-level line breaks.
    top_level_breaks = json_array_length(wrap_in_array("},0,")) - json_array_length(
        wrap_in_array("},")
    )
    all_top_level = top_level_breaks == regexp_count(
        text, lit(_OBJECT_BEFORE_LINE_BREAK)
    )
    return (
        when(text.rlike(_ARRAY_START), text)
        .when(~text.contains("\n"), format_string("[%s]", text))
        .when(~text.contains("[") | all_top_level, wrap_in_array("},"))
    )


def _decode_bar(entry: Column) -> Column:
    text = entry["value"]
    number = text.try_cast("double")
    price = when(text.rlike(_JSON_NUMBER) & is_finite(number), number)
    return struct(entry["key"].alias("ts"), price.alias("price"))


def _decode_object(fields: Column, symb: Column) -> Column:
    has_one_symb = size(array_remove(map_keys(fields), "symb")) == size(fields) - 1
    entries = F.filter(map_entries(fields), lambda entry: entry["key"] != "symb")
    return struct(
        when(has_one_symb, symb).alias("symb"),
        sort_array(transform(entries, _decode_bar)).alias("bars"),
    )


def non_empty_string(value: Column) -> Column:
    """Return a variant's value if it is a non-empty JSON string, otherwise null."""
    text = value.try_cast("string")
    return when((schema_of_variant(value) == "STRING") & (text != ""), text)


def _extract_symbols(objects: Column, array_text: Column) -> Column:
    """Extract each parsed object's `symb` if it is a non-empty string.

    A string map cannot distinguish "7" from 7, so only inputs with ambiguous values are reparsed.
    """
    raw_symbols = transform(objects, lambda fields: fields["symb"])
    is_ambiguous = exists(raw_symbols, lambda symb: ~symb.rlike(_UNAMBIGUOUS_STRING))
    typed_objects = from_json(
        array_text, "array<struct<symb:variant>>", _STRICT_JSON_OPTIONS
    )
    validated_symbols = transform(
        typed_objects, lambda fields: non_empty_string(fields["symb"])
    )
    return when(is_ambiguous, validated_symbols).otherwise(raw_symbols)


def decode_objects(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a JSON column into one row per object, with `object_pos`, `symb`, `ts` and `price`.

    The `ts` and `price` arrays are sorted by label and retain duplicate labels. A price is null
    unless it is a finite JSON number, quoted or not. `symb` is null unless the object has exactly
    one and it is a non-empty string. Malformed input yields one row with all four columns null.
    """
    passthrough_cols = [name for name in df.columns if name != text_col]

    def decode(objects: Column) -> Column:
        return zip_with(
            objects, _extract_symbols(objects, col(text_col)), _decode_object
        )

    decoded = posexplode_outer(
        transform(array(parse_objects(col(text_col))), decode)[0]
    )
    return (
        df.withColumn(text_col, _as_array_text(col(text_col)))
        .select(*passthrough_cols, decoded.alias("object_pos", "object"))
        .select(
            *passthrough_cols,
            "object_pos",
            "object.symb",
            "object.bars.ts",
            "object.bars.price",
        )
    )


def has_duplicate_label() -> Column:
    """Check whether a row from `decode_objects` contains a duplicate label."""
    return size(array_distinct("ts")) < size("ts")


def has_bad_price() -> Column:
    """Check whether a row from `decode_objects` contains a null price."""
    return exists("price", isnull)


def encode_object(symb: Column, labels: Column, prices: Column) -> Column:
    """Serialize a wide JSON object: label-price pairs in the given order, followed by `symb`."""
    bars = to_json(map_from_arrays(labels, prices))
    symbol = to_json(struct(symb.alias("symb")))
    return concat(rtrim(bars, lit("}")), lit(","), ltrim(symbol, lit("{")))


def unpivot_wide(wide_df: DataFrame) -> DataFrame:
    """Unpivot a table with `symb` and a price column per time label into `symb`, `ts`, `price`."""
    labels = [name for name in wide_df.columns if name != "symb"]
    quoted = (f"`{label.replace('`', '``')}`" for label in labels)
    prices = [
        col(name).try_cast("double").alias(label) for name, label in zip(quoted, labels)
    ]
    bars = wide_df.unpivot("symb", prices, "ts", "price")
    return bars.filter(col("symb").isNotNull() & is_finite(col("price")))
