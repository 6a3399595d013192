"""End-to-end corpus jobs, each applying one operator to a full table in a data directory."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from chartrhyme.llm import (
    centroids,
    decontamination,
    minhash,
    mixing,
    quality,
    ranking,
    repeats,
    secrets,
    simhash,
    urls,
)
from chartrhyme.llm.tokens import count_tokens
from chartrhyme.llm.toxicity import fit_toxicity
from chartrhyme.sources.catalog import read_table
from chartrhyme.sources.scratch import scratch_folder

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
EMBEDDING_DIMENSIONS = 64

SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Gambling, adult, pharma, spam and advertising sites, plus non-content pages.
BLOCKED_PATTERNS = (
    *(
        "||casino-",
        "||casino.",
        "-casino.",
        "||poker-",
        "-poker.",
        "-bets.",
        "||betting-",
    ),
    *("||adult-", "||porn-", "||porn.", "||xxx-", ".xxx^", "-pills.", "||viagra-"),
    *(
        "||spam-",
        "||ads-",
        "||ads.",
        "||adserver.",
        "/adclick?",
        "/click?*affiliate_id=",
    ),
    *(
        "/wp-admin/",
        "/wp-login.php",
        "/checkout/cart^",
        "^add-to-cart=",
        "^replytocom=",
    ),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some of its words replaced."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cyclic source weights (1, 2, 3) and return each document's word allocation in the mix."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).allocation()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scores = fit_toxicity(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_direct")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List the secrets detected in each document. With a `ledger_dir`, later runs are incremental."""
    ledger = secrets.SecretLedger(spark, ledger_dir or scratch_folder(spark))
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated passages of at least 200 bytes and return removal statistics per document."""
    deduplicated = repeats.find_repeats(
        read_table(spark, data_dir, "documents")
    ).removed()
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. Site rules take precedence over the blocked patterns."""
    sites = pa.table(list(map(list, zip(*SITE_RULES))), ["verdict", "host", "path"])
    patterns = pa.table(
        {"verdict": ["block"] * len(BLOCKED_PATTERNS), "pattern": BLOCKED_PATTERNS}
    )
    rules = urls.compile_site_rules(spark.createDataFrame(sites)).union(
        urls.compile_pattern_rules(spark.createDataFrame(patterns))
    )
    return urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it passes the quality rule cascade."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed = quality.assess_quality(
        read_table(spark, data_dir, "documents"), measures=metrics
    )
    base_rejection = quality.first_rejection(
        quality.BASE_RULES, {name: col(name) for name in metrics}
    )
    return assessed.select(
        "doc_id", *metrics, base_rejection.isNotNull().alias("base_failed"), "kept"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of five-word shingles and mark one per group as kept."""
    groups = minhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_canonical)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by lexical relevance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ranking.search(docs, benchmark)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the embeddings to eight clusters and report each cluster's inertia."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clustering = centroids.cluster_vectors(embeddings, EMBEDDING_DIMENSIONS)
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    clusters = clustering.clusters.select(
        "cluster", "cluster_inertia", digest.alias("centroid_sha256")
    )
    inertia = lit(clustering.inertia).cast("long").alias("inertia")
    return clustering.assignments.join(broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia, "centroid_sha256"
    )
