"""Corpus preparation pipeline: quality filtering, deduplication, source mixing and tokenisation.

Each stage takes a SparkSession, the output of the previous stage and the input table directory. Every stage
except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm import line_dedup, mixing, quality, simhash, tokenizing
from trackpulse.llm.queries import CLEAN, PRODUCTION_MIX, graded_ratings, read_table
from trackpulse.sources.scratch import create_scratch_folder
from trackpulse.sources.tables import TableFolder


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than junk or toxic. Null and blank texts are dropped."""
    model = quality.fit_quality_model(
        docs, graded_ratings(read_table(spark, sf_dir, "labels"))
    )
    return quality.select_documents(docs, model, min_grade=CLEAN)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that contained only duplicates.

    If present, ``n_chars`` is recomputed from the new text and is null for null text.
    """
    deduped_df = line_dedup.remove_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their id; null counts as a source."""
    return mixing.mix_sources(docs, PRODUCTION_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and verify the round trip by decoding it. Null text produces no tokens."""
    return tokenizing.encode(docs, verify=True)


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet and reading it back.

    By default, outputs are kept in the shared scratch directory until the application exits. With ``output_dir``
    they persist, and a rerun with the same directory resumes after the last completed stage. New input requires
    a new directory.
    """
    checkpoints = TableFolder(
        spark, output_dir or create_scratch_folder(spark, "pipeline")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoints.exists(name):
            checkpoints.replace(name, stage(spark, docs, sf_dir))
        docs = checkpoints.read(name)
    return docs
