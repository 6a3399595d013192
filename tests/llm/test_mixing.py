"""Test source mixing against a Python reference that sorts each source."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from chartrhyme.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_nulls_first
from tests.support import NO_COALESCE_CONF, create_df, collect_sorted_rows, settings

WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(**sizes_by_source):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [(doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(rows)]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "a10", "a2", "é", "～", "\U0001f600", None]
    docs_df = documents(spark, [(1, "", source) for source in sources[::-1] * 2])
    with settings(spark, NO_COALESCE_CONF):
        weights = dict(assign_cyclic_weights(docs_df, (1, 2, 3)).collect())
    assert [weights[source] for source in sources] == [1, 2, 3, 1, 2, 3, 1, 2]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs_df = documents(
        spark, make_sized_documents(a=[100] * 8 + [40], b=[150], c=[10], d=[0])
    )
    allocation_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (1, 2, 3))
    ).allocation()
    assert dict(collect_sorted_rows(allocation_df, "source", "target")) == {
        "a": 520,
        "b": 450,
        "c": 30,
        "d": 0,
    }
    assert collect_sorted_rows(allocation_df.filter("source > 'a'"), "taken") == [
        (0,),
        (30,),
        (450,),
    ]


def test_allocates_full_epochs_then_fills_remainder_in_key_order(spark):
    docs_df = documents(
        spark, make_sized_documents(a=range(1, 200), b=range(0, 120), c=range(30, 130))
    )
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 2.0), ("c", 1.0), ("c", 2.0)]
    )
    with settings(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": 7}):
        mix = mix_sources(docs_df, weights_df)
        allocation = collect_sorted_rows(mix.allocation())
    sampling_keys = dict(collect_sorted_rows(mix.draws, "doc_id", "key"))
    docs_by_source = defaultdict(list)
    for doc_id, size, source_size, target, _, copies, source in allocation:
        docs_by_source[source, source_size, target].append(
            (sampling_keys[doc_id], size, copies)
        )

    for (_, source_size, target), source_docs in docs_by_source.items():
        epochs, remainder = divmod(target, source_size)
        for _, size, copies in sorted(source_docs):
            assert copies == epochs + (size / 2 <= remainder)
            remainder -= size
        assert (
            abs(sum(size * copies for _, size, copies in source_docs) - target) <= 100
        )
    assert (
        collect_sorted_rows(
            mix_sources(docs_df.repartition(5), weights_df).allocation()
        )
        == allocation
    )


def test_samples_documents_in_proportion_to_quality_weight(spark):
    docs_df = documents(spark, make_sized_documents(a=[1] * 9000))
    weights_df = create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)])
    quality = lit([4.0, 1.0, float("nan")])[(col("doc_id") % 3).cast("int")]
    mix = mix_sources(docs_df, weights_df, budget_share=0.05, quality=quality)
    sample_counts = Counter(
        doc_id % 3 for doc_id, in collect_sorted_rows(mix.documents(), "doc_id")
    )
    assert sample_counts.total() == 450 and sample_counts[2] == 0
    assert sample_counts[0] / sample_counts[1] == pytest.approx(4, rel=0.25)


def test_replicates_edge_case_rows_according_to_allocation(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    allocation = collect_sorted_rows(
        mix.allocation(), "doc_id", "source", "size", "copies"
    )
    expected_sizes = [
        (i, source, len((text or "").encode().split()))
        for i, text, source in EDGE_CASE_ROWS
    ]
    assert [row[:3] for row in allocation] == sort_nulls_first(expected_sizes)

    assert mix.documents().columns == [*docs_df.columns, "epoch"]
    expected_rows = [(*row[:2], epoch) for row in allocation for epoch in range(row[3])]
    assert collect_sorted_rows(
        mix.documents(), "doc_id", "source", "epoch"
    ) == sort_nulls_first(expected_rows)
    assert max(row[3] for row in allocation) == 3


def test_excludes_sources_with_missing_or_invalid_weights(spark):
    docs_df = documents(spark, make_sized_documents(a=[5], b=[5], c=[5], d=[5], e=[1]))
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", -1.0), ("b", None), ("c", float("nan")), ("e", 1.0)],
    )
    assert (
        collect_sorted_rows(mix_sources(docs_df, weights_df).documents(), "source")
        == [("e",)] * 3
    )


def test_empty_table_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    assert mix.allocation().count() == mix.documents().count() == 0
