"""Helpers for building small test corpora from synthetic text."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Two words",
    "\x00",
    "É ß İ K 漢字 😀 x y\x0bz\x1cw",
]

# Column names that the operators use internally, plus one that is not a plain identifier.
CONFLICTING_COLUMNS = [
    *"block line row key size score copies draw rate target place code node digest kept spans words".split(),
    *"n_lines n_exact other_0 component_id fingerprint position template token_ids a.b".split(),
]


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = [
        "ta",
        "re",
        "mi",
        "on",
        "lu",
        "sha",
        "ké",
        "ver",
        "do",
        "ñi",
        "po",
        "el",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random insertions, deletions or substitutions to ``text``."""
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        inserted, n_deleted = rng.choice([("x", 0), ("", 1), ("é", 1)])
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the full documents schema from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else None,
            "n_chars": text and len(text) or 0,
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(documents_table(rows))
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def write_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(documents_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def sample_texts(data_dir: str) -> list[tuple[int, str | None]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component by propagating the minimum label until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
