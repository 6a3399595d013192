"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "fingerprint",
        "size",
        "key",
        "plan",
        "origin",
        "words",
        "tokens",
        "findings",
    ),
    *(
        "count",
        "score",
        "toxic",
        "kept",
        "spans",
        "anchor",
        "weight",
        "token",
        "target",
        "a.b",
    ),
    *(
        "node",
        "digest",
        "buckets",
        "terms",
        "length",
        "rank",
        "lot",
        "cluster",
        "distance",
    ),
)
_SYLLABLES = "ka lo mi nu pe ra si to vu we an or el ish und ment é ü".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\r\n\x0b\x0c", "a"),
    (904, "One", "B"),
    (905, "two Words", "é"),
    (906, "no break space İ ẞ \U0001f600\U0001f600 \x00 \x1c 漢字かな end", None),
    (907, generate_text(907, 30_000), "a"),
    (908, "x" * 70_000, "B"),
    (909, "again and " * 4_000, "a"),
    (910, generate_text(910, 80), "B"),
    (910, generate_text(910, 80), "B"),
    (911, generate_text(911, 80), "é"),
    (911, generate_text(912, 80), "é"),
    (None, generate_text(913, 80), "a"),
    (None, generate_text(914, 80), None),
    (None, None, None),
]


def make_document_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Build document rows for a single source, with sequential IDs starting at 0."""
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(create_df(spark, SCHEMA, rows))


def sort_nulls_first(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
