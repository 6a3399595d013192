"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and reweight.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the
last preserve their input columns. Extra columns pass through, empty input yields empty output, and
nulls and duplicate rows are handled as documented by the stage's operator.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartrhyme.llm import decontamination, mixing, quality, secrets, simhash
from chartrhyme.llm.corpus import store_result
from chartrhyme.llm.jobs import SOURCE_WEIGHT_CYCLE
from chartrhyme.sources.catalog import read_table
from chartrhyme.sources.scratch import scratch_folder

LEDGER_SETTING = "spark.chartrhyme.llm.secretLedger"
"""Config key for a persistent secret scan ledger folder, so later runs scan only new texts."""


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each text and update `n_chars` for the texts that change."""
    folder = spark.conf.get(LEDGER_SETTING, None) or scratch_folder(spark)
    ledger = secrets.SecretLedger(spark, folder)
    return secrets.redact_secrets(docs, ledger, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with source weights cycling through 1, 2, 3; `epoch` numbers each copy."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).documents()


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
