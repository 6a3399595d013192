"""Test the pipeline on a corpus with one targeted case per stage. All test data is synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from chartrhyme.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, collect_sorted_rows

QUESTION = generate_text(50, 30)
CLEAN_ROWS = [
    (i, f"{generate_text(i, 300)} 3.14159265358979323846", "ab"[i % 2])
    for i in range(10)
]
DIRTY_ROWS = [
    (20, "### ".join(generate_text(20, 100).split()), "a"),
    (21, CLEAN_ROWS[0][1].replace(" ", "  "), "b"),
    (22, f"{generate_text(22, 100)} {QUESTION}", "a"),
    (23, f"{generate_text(23, 100)} password=MadeUpForTheTest", "b"),
]


def write_tables(spark, data_dir, rows):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.withColumn("epoch", lit("mine")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", [(0, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ids(docs_df):
    return [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    results = [write_tables(spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    raw_df, filtered_df, deduplicated_df, decontaminated_df, redacted_df, mixed_df = (
        results
    )

    assert all(df.dtypes == raw_df.dtypes for df in results[:-1])
    clean_ids = [None, None, *range(10)]
    assert ids(filtered_df) == [*clean_ids, 21, 22, 23, 906, 907, 910, 910, 911, 911]
    assert ids(deduplicated_df) == [*clean_ids, 22, 23, 906, 907, 910, 911, 911]
    assert (
        ids(decontaminated_df)
        == ids(redacted_df)
        == [*clean_ids, 23, 906, 907, 910, 911, 911]
    )
    redacted_text = f"{generate_text(23, 100)} password=[SECRET]"
    assert collect_sorted_rows(
        redacted_df.exceptAll(decontaminated_df), "text", "n_chars"
    ) == [(redacted_text, len(redacted_text))]

    copy_counts = dict(mixed_df.groupBy("doc_id").count().collect())
    assert [copy_counts[doc_id] for doc_id in (1, 3, 23, 910)] == [3] * 4
    assert mixed_df.drop("epoch_").subtract(redacted_df).isEmpty()


@pytest.mark.parametrize("rows", [[], CLEAN_ROWS[:1] * 2])
def test_run_applies_all_stages(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(mixed_df, "doc_id", "text", "source") == rows[:1]
