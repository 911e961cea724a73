import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents_table,
    random_text,
    sample_texts,
    add_typos,
)
from tests.support import assert_same_rows, collect_rows
from trackpulse.llm.blocks import Block, DuplicateKeyDetector, _build_replies
from trackpulse.llm.queries import repeated_passages
from trackpulse.llm.substring_dedup import (
    _SubstringDedupJob,
    remove_duplicate_substrings,
)
from trackpulse.llm.suffix_array import build_suffix_array


def brute_force(rows, width):
    """Yield the expected (doc_id, n_bytes, removed spans, kept bytes) by indexing every ``width``-byte window."""
    encoded = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(encoded, key=lambda row: row[1]):
        for start in range(len(data) - width + 1):
            first_seen.setdefault(data[start : start + width], sort_key)
    for doc_id, sort_key, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_seen[data[start : start + width]] < sort_key:
                mask[start : start + width] = b"\x01" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )


def overlapping_corpus():
    rng = random.Random(5)
    original = random_text(rng, 400)
    passage = random_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 5,
        *[add_typos(rng, original, 6) for _ in range(12)],
        *[
            f"{random_text(rng, 30)} {passage[rng.randrange(20) :]} {random_text(rng, 30)}"
            for _ in range(40)
        ],
        *[
            "a" * 49,
            "a" * 50,
            "a" * 5000,
            "ab" * 900,
            "ba" * 30,
            passage[:25],
            passage[25:50],
        ],
        *["".join(rng.choices("ab", k=300)) for _ in range(5)],
        random_text(rng, 30_000) + original,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -20),
        (7, passage),
        (900, "z" * 80),
        (900, "z" * 80),
        (None, original),
        (None, "y" * 60),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 97, 98, 255]), max_size=120), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    data = bytes(symbols) * repeats
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def test_suffix_array_matches_naive_sort_on_repeated_text():
    data = (random_text(random.Random(1), 1500) * 2).encode()
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@pytest.mark.parametrize(
    ("width", "max_copies", "block_bytes"),
    [(50, 2048, None), (50, 3, 4000), (8, 20, 20_000), (131, 1, None)],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, width, max_copies, block_bytes
):
    rows = overlapping_corpus()
    assert_same_rows(
        remove_duplicate_substrings(
            create_documents_df(spark, rows), width, max_copies, block_bytes
        ),
        brute_force(rows, width),
    )


def test_frequent_passage_uses_only_as_many_buckets_as_needed():
    passage = random_text(random.Random(2), 40)
    job = _SubstringDedupJob(50, 100, DuplicateKeyDetector(1))
    blocks = [
        Block(block_id, documents_table([(block_id, passage)]))
        for block_id in range(300)
    ]
    reports = pa.concat_tables(map(job.report_anchors, blocks))
    replies = _build_replies(reports, 0xFFFF)
    passages = pa.concat_tables(
        job.cut_passages(block, replies.slice(block.number, 1)) for block in blocks
    )
    assert len(passages["home"].unique()) == 4


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    rows = [
        (1, "0123456789"),
        (2, "abcdefghij"),
        (3, "56789abcde"),
        (4, "<0123456789abcdefghij>"),
        (5, "wxyz" * 9),
    ]
    deduped = dict(
        collect_rows(
            remove_duplicate_substrings(create_documents_df(spark, rows), min_bytes=10),
            "doc_id",
            "kept",
        )
    )
    assert deduped == {
        1: b"0123456789",
        2: b"abcdefghij",
        3: b"56789abcde",
        4: b"<>",
        5: b"wxyz" * 9,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    assert_same_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows)),
        brute_force(rows, 50),
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force(
            sample_texts(sample_dir), 50
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
