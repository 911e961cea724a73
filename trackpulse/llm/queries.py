"""Entry points that take ``(spark, data_dir)`` and run each corpus operator with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm import (
    embedding_dedup,
    license_scan,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    tokenizing,
)

# Ordinal grades derived from the raters' ``quality`` and ``toxic`` flags.
JUNK, TOXIC, CLEAN = 0, 1, 2

PRODUCTION_MIX = mixing.MixConfig(
    mixing.cyclic_weights([1, 2, 3]), budget=1.0, max_repeats=3.0
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Map labels to grades: junk, well written but toxic, or clean. The grade is null if a required flag is null."""
    is_good = F.col("quality") > 0
    is_toxic = F.col("toxic") > 0
    grade = (
        F.when(~is_good, JUNK)
        .when(is_good & is_toxic, TOXIC)
        .when(is_good & ~is_toxic, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, graded_ratings(read_table(spark, data_dir, "labels"))
    )
    return quality.grade_documents(docs, model, min_grade=CLEAN)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links at a cosine similarity threshold of 0.93, duplicate group and keep flag."""
    return embedding_dedup.link_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its near-duplicate group at Hamming distance 3."""
    groups_df = simhash.simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within 5% edit distance (at least two edits allowed)."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, with a digest of the remainder."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return tokenizing.encode(read_table(spark, data_dir, "documents"), verify=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the production mix, with its source's size and target."""
    plan_df = mixing.plan_mix(read_table(spark, data_dir, "documents"), PRODUCTION_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts by kind, a digest of the known-pattern matches, and all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span["kind"] != secret_scan.RANDOM)
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize licenses per document: positions of license name matches, all matched labels, and the highest score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    phrase_matches = F.filter("matches", lambda match: match["is_phrase"])
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )
