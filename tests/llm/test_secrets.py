"""Test secret detection against a Python regex reference implementation.

All credentials in this module are fake test values.
"""

import hashlib
import random
import re

import pytest

from chartrhyme.llm.jobs import secret_findings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    make_document_rows,
)
from tests.support import collect_sorted_rows

HEX = "0123456789abcdef"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_findings(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, re.I | re.A, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 18),
    ]
    findings = [
        (match.start(), kind, match.end())
        for kind, pattern, flags, group, min_length in [
            *rules,
            ("hex", "[0-9a-f]+", 0, 0, 16),
        ]
        for match in re.finditer(pattern, text, flags)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[0])


def test_findings_span_full_assignment_and_require_min_value_length(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "passwd:",
        'ApiKey"  = "',
        "ſecret=",
        "token=",
        "AKIA",
        "akia",
        "ZZ99ZZ9",
        HEX,
    ]
    fragments += [
        HEX[:11],
        "=",
        "'",
        " ",
        "\t",
        "\r\n",
        "\0",
        " ",
        "İ",
        "\U00010400",
        "a",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(2000)]
    rows = (
        make_document_rows(
            [f'\U0001f600 token = "{HEX}"', "password = " + "x" * 11, *texts]
        )
        + EDGE_CASE_ROWS
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def summarize_findings(text):
        findings = reference_findings(text or "")
        kinds = [kind for _, kind, _ in findings]
        spans = ",".join(f"{kind}:{start}:{end}" for start, kind, end in findings)
        digest = hashlib.sha256(spans.encode()).hexdigest()
        return *map(kinds.count, ("assign", "access", "hex")), digest, spans

    assert [summarize_findings(text)[-1] for _, text, _ in rows[:2]] == [
        "assign:2:27,hex:11:27",
        "",
    ]
    expected = sort_nulls_first(
        (doc_id, *summarize_findings(text)) for doc_id, text, _ in rows
    )
    assert collect_sorted_rows(secret_findings(spark, str(tmp_path))) == expected
