"""Additive document fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a wide vector of small signed integers, and a fingerprint is the lane-wise sum of these
vectors modulo 2^16. As a result, paragraph order does not matter, a paragraph is inserted or deleted by adding or
subtracting its vector, and the fingerprint of a whole collection is an ordinary distributed sum.

The vectors of different paragraphs are nearly orthogonal, so comparing two fingerprints also estimates the fraction
of paragraphs they share. The hash detects accidental changes but is not secure against deliberate collisions.

A paragraph is a line stripped of leading and trailing ASCII whitespace; blank lines are ignored. Null text is treated
as empty and has an all-zero fingerprint. A null fingerprint is also treated as all zeros.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import shake_128
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.workers import add_package_to_worker_path, iter_utf8_texts

LANES = 256
_LANE_DTYPE = np.dtype(">i2")
_PARAGRAPHS_PER_BATCH = 4096


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint as a binary value of ``LANES`` big-endian 16-bit integers."""
    return _apply_arrow_udf(_fingerprint_batch, "binary", text)


def update_fingerprint(known: Column, inserted: Column, deleted: Column) -> Column:
    """Update the fingerprint ``known`` by adding the paragraphs in ``inserted`` and removing those in ``deleted``.

    The original document is not needed. Paragraphs present in both texts cancel out without being hashed, so the
    two can also be the new and old versions of an edited passage.
    """
    return _apply_arrow_udf(
        _update_fingerprint_batch, "binary", known, inserted, deleted
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1. Only identical fingerprints score 1.

    For texts without repeated paragraphs, this estimates the Jaccard similarity with a standard error below 0.04.
    Accuracy degrades once lanes overflow, at a million paragraphs or 2,000 copies of one; equality remains exact.
    """
    return _apply_arrow_udf(_similarity_batch, "double", left, right)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every input row, including duplicate rows and null ids."""
    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def aggregate_fingerprints(
    fingerprints: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum each group's fingerprints into one ``fingerprint`` covering the paragraphs of all its documents.

    The result does not depend on how the corpus is ordered, partitioned or split into documents.
    """
    lane_value = F.conv(
        F.hex(F.substring("fingerprint", F.col("lane") * 2 + 1, 2)), 16, 10
    ).cast("long")
    hex_digits = F.lpad(F.hex(F.zeroifnull(F.sum(lane_value)) % (1 << 16)), 4, "0")
    ordered_digits = F.sort_array(F.collect_list(F.struct("lane", "digits")))["digits"]
    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane")
    return (
        fingerprints.select(F.struct(*group_cols).alias("group"), "fingerprint", lanes)
        .groupBy("group", "lane")
        .agg(hex_digits.alias("digits"))
        .groupBy("group")
        .agg(F.unhex(F.array_join(ordered_digits, "")).alias("fingerprint"))
        .select("group.*", "fingerprint")
    )


def _apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    add_package_to_worker_path(SparkSession.active())
    return F.arrow_udf(func, return_type)(*columns)


def _split_paragraphs(text: bytes) -> Iterator[bytes]:
    return filter(None, map(bytes.strip, text.split(b"\n")))


def _sum_paragraph_vectors(paragraphs: Iterable[bytes]) -> np.ndarray:
    total = np.zeros(LANES, np.int64)
    remaining = iter(paragraphs)
    while digests := [
        shake_128(paragraph).digest(LANES)
        for paragraph in islice(remaining, _PARAGRAPHS_PER_BATCH)
    ]:
        # Map each byte to an odd integer from -15 to 15, so that every lane has zero mean.
        total += (
            ((np.frombuffer(b"".join(digests), np.int8) >> 3) | 1)
            .reshape(-1, LANES)
            .sum(axis=0)
        )
    return total


def _decode_lanes(fingerprints: pa.Array) -> Iterator[np.ndarray]:
    zeros = bytes(LANES * _LANE_DTYPE.itemsize)
    return (
        np.frombuffer(value.as_py() or zeros, _LANE_DTYPE).astype(np.int64)
        for value in fingerprints
    )


def _encode_lanes(sums: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(
        [lanes.astype(_LANE_DTYPE).tobytes() for lanes in sums], pa.binary()
    )


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    return _encode_lanes(
        _sum_paragraph_vectors(_split_paragraphs(text))
        for text in iter_utf8_texts(texts)
    )


def _update_fingerprint_batch(
    known: pa.Array, inserted: pa.Array, deleted: pa.Array
) -> pa.Array:
    def apply_delta(lanes: np.ndarray, new_text: bytes, old_text: bytes) -> np.ndarray:
        new = Counter(_split_paragraphs(new_text))
        old = Counter(_split_paragraphs(old_text))
        return (
            lanes
            + _sum_paragraph_vectors((new - old).elements())
            - _sum_paragraph_vectors((old - new).elements())
        )

    return _encode_lanes(
        map(
            apply_delta,
            _decode_lanes(known),
            iter_utf8_texts(inserted),
            iter_utf8_texts(deleted),
        )
    )


def _similarity_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    def tanimoto_similarity(a: np.ndarray, b: np.ndarray) -> float:
        intersection = int(a @ b)
        union = int(a @ a) + int(b @ b) - intersection
        return max(intersection, 0) / union if union else 1.0

    return pa.array(
        map(tanimoto_similarity, _decode_lanes(left), _decode_lanes(right)),
        pa.float64(),
    )
