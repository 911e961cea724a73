import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text
from tests.support import collect_rows
from trackpulse.llm.fingerprints import (
    LANES,
    update_fingerprint,
    aggregate_fingerprints,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)

PARAGRAPHS = [random_text(random.Random(seed), 12) for seed in range(40)]
ZERO_FINGERPRINT = bytes(2 * LANES)


def join_paragraphs(*index_ranges):
    return "\n".join(PARAGRAPHS[i] for indices in index_ranges for i in indices)


def test_equal_paragraph_multisets_have_equal_fingerprints(spark):
    texts = [
        "a\nb\nc",
        " c \r\n\n\na\nb\n",
        "a\nb\nc\nc",
        "a\nb",
        "a b\nc",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    actual = collect_rows(fingerprint_documents(create_documents_df(spark, rows)))
    fingerprints = dict(actual)
    assert len(actual) == len(rows)
    assert fingerprints[0] == fingerprints[1] == fingerprints[None]
    assert [
        doc_id
        for doc_id in range(len(texts))
        if fingerprints[doc_id] == ZERO_FINGERPRINT
    ] == [5, 6, 7, 8]
    assert len(set(fingerprints.values())) == len(texts) - 4


def test_incremental_update_matches_full_rehash_even_with_lane_overflow(spark):
    repeated_text = "same\n" * 70_000
    edits = [
        (
            join_paragraphs(range(5)),
            join_paragraphs(range(5, 8)),
            join_paragraphs(range(2)),
            join_paragraphs(range(2, 8)),
        ),
        (None, "new", None, "new"),
        ("only", "", "only", ""),
        ("a\nb", "b\nc", "b\na", "b\nc"),
        (repeated_text + "last", "first", repeated_text, "first\nlast"),
    ]
    df = spark.createDataFrame(
        edits, "before string, inserted string, deleted string, after string"
    )
    updated_fingerprint = update_fingerprint(
        fingerprint(F.col("before")), F.col("inserted"), F.col("deleted")
    )
    assert collect_rows(
        df.select(updated_fingerprint == fingerprint(F.col("after")))
    ) == [(True,)] * len(edits)


def test_similarity_approximates_paragraph_jaccard_index(spark):
    pairs = [
        (
            join_paragraphs(range(20)),
            join_paragraphs(range(n, n + 20)),
            (20 - n) / (20 + n),
        )
        for n in range(21)
    ]
    df = spark.createDataFrame(
        [*pairs, (None, "", 1.0), ("", "text", 0.0)],
        "a string, b string, jaccard double",
    )
    estimates_df = df.select(
        fingerprint_similarity(fingerprint(F.col("a")), fingerprint(F.col("b"))),
        "jaccard",
    )
    for estimate, jaccard in collect_rows(estimates_df):
        assert 0 <= estimate <= 1 and (estimate == 1) == (jaccard == 1)
        assert estimate == pytest.approx(jaccard, abs=0.12)


def test_aggregate_fingerprint_is_independent_of_document_boundaries(spark):
    rows = [
        (1, join_paragraphs(range(30))),
        *[(2, join_paragraphs(range(start, 30, 7))) for start in range(7)],
        (3, None),
    ]
    fingerprints_df = fingerprint_documents(create_documents_df(spark, rows))
    expected = dict(collect_rows(fingerprints_df))[1]
    assert dict(collect_rows(aggregate_fingerprints(fingerprints_df, ["doc_id"]))) == {
        1: expected,
        2: expected,
        3: ZERO_FINGERPRINT,
    }
    assert collect_rows(
        aggregate_fingerprints(fingerprints_df.filter("doc_id > 1"))
    ) == [(expected,)]


def test_handles_empty_input(spark):
    assert (
        aggregate_fingerprints(
            fingerprint_documents(create_documents_df(spark, []))
        ).count()
        == 0
    )
