"""Detect near-duplicate documents with SimHash.

Text is lower-cased (ASCII only) and split on ASCII whitespace. Its shingles are its word n-grams, including
duplicates; a text with fewer than n words forms a single shingle. A bit of the 64-bit fingerprint is set if it is set
in more than half of the shingles' XXH64 hashes. Documents are linked if their fingerprints are within a given Hamming
distance.

Fingerprints are deduplicated before ``pigeonhole`` searches for edges, so exact duplicates cost only one row each.

Null text and text with no words have fingerprint zero, which is matched like any other. Rows that share an id are
treated as one document. Rows with a null id belong to no group.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trackpulse.llm.components import components
from trackpulse.llm.pigeonhole import BITS, find_hamming_edges
from trackpulse.llm.workers import map_texts, store_findings
from trackpulse.operators.skew import lookup_join
from trackpulse.sources.scratch import materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each input row's ``doc_id``, signed ``fingerprint`` and the smallest id in its connected component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprints = store_findings(
        map_texts(docs, lambda text: (simhash(text, shingle_words),), "code long"),
        "simhashes",
    )
    has_id = F.col("doc_id").isNotNull()
    nodes = materialize(
        fingerprints.filter(has_id).groupBy("code").agg(F.min("doc_id").alias("node")),
        "distinct-simhashes",
    )
    edges = store_findings(find_hamming_edges(nodes, max_distance), "simhash-links")
    labelled_nodes = nodes.join(components(edges), "node", "left")
    groups = labelled_nodes.select(
        "code", F.coalesce("component", "node").alias("component_id")
    )
    return lookup_join(fingerprints, groups, ["code"], "left", ["doc_id"]).select(
        "doc_id",
        F.col("code").alias("fingerprint"),
        F.when(has_id, F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordered by id and then text, plus all rows with a null id."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .join(canonical_ids.distinct(), "doc_id")
        .select("row.*")
        .union(docs.filter(F.col("doc_id").isNull()))
    )


def simhash(text: str, shingle_words: int) -> int:
    """Compute a text's SimHash fingerprint as a signed 64-bit integer."""
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))],
            strict=False,
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )
