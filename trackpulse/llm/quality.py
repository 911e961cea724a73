"""A document quality classifier trained on graded ratings with ordinal regression.

A single weight vector maps a text's hashed features to a score. Ordered thresholds on that score give the
probability of reaching each grade, and from those the expected grade. The features are the words and stems of the
whole text, plus ratio features: the proportions of uppercase letters, digits, each punctuation mark and repetition.
A stem's value increases with the number of distinct words that share it. Word features are length-normalized
because a long text can contain almost any word by chance.

The model is fitted on a bounded sample of the rated documents. Scoring is a map over all documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.arrays import run_lengths, run_starts
from trackpulse.llm.ordinal import fit_cumulative_logit
from trackpulse.llm.workers import (
    add_package_to_worker_path,
    map_texts,
    iter_utf8_texts,
)
from trackpulse.sources.scratch import materialize

WORD_BUCKETS = 1 << 20
MAX_GRADES = 32

_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)
# Prefixes of these byte lengths approximate a longer word's stem, so weights generalize across word forms.
_STEM_BYTES = (4, 5, 6, 7)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in members for byte in range(256)]
        for members in (ascii_uppercase, digits, "\n", *punctuation)
    ],
    float,
)
# Each ratio is between 0 and 1 and sets one binary feature for each of these thresholds that it exceeds.
_RATIO_THRESHOLDS = np.array([0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7])
_REPETITION_MEASURES = 2
N_FEATURES = WORD_BUCKETS + (len(_BYTE_CLASSES) + _REPETITION_MEASURES) * len(
    _RATIO_THRESHOLDS
)

# A stem is counted once per distinct word that shares it, up to this cap.
_MAX_FORMS = 3
# Each feature is packed into a single integer, with its count in the low bits.
_COUNT_BITS = 8
_MAX_COUNT = (1 << _COUNT_BITS) - 1
# Above roughly this many distinct words, word feature values scale with the inverse square root of that count.
_SHORT_TEXT_WORDS = 100

# Minimum z-score for a feature's association with a grade. Stricter for words, which far outnumber ratio features.
_WORD_EVIDENCE, _MEASURE_EVIDENCE = 5.0, 3.0
# Prior standard deviation for the weight of a feature that perfectly predicts a grade.
_INFORMATION_GAIN_SCALE = 30.0
# A marker feature for a grade has this fraction of its occurrences in that grade, and the rest in higher grades.
_MARKER_PURITY = 0.75
# Log Bayes factor at which the marker probability is 0.5, and the prior standard deviation of a marker's weight.
_MARKER_EVIDENCE, _MARKER_SCALE = 8.0, 20.0


class Features(NamedTuple):
    """Sparse features: ``ids`` below ``N_FEATURES``, their ``counts``, and the text's distinct word count."""

    ids: np.ndarray
    counts: np.ndarray
    n_words: int | np.ndarray

    @classmethod
    def unpacked(cls, codes: np.ndarray, n_words: int | np.ndarray) -> Features:
        return cls(codes >> _COUNT_BITS, codes & _MAX_COUNT, n_words)

    def packed(self) -> tuple[np.ndarray, int | np.ndarray]:
        """Pack each id and its count into an int32 code, and return the codes with ``n_words``."""
        return (self.ids << _COUNT_BITS | np.minimum(self.counts, _MAX_COUNT)).astype(
            np.int32
        ), self.n_words

    def values(self) -> np.ndarray:
        """Return the feature values: capped, length-normalized counts for words and stems, and 1 for ratio features."""
        normalized_counts = np.minimum(self.counts, _MAX_FORMS) / np.sqrt(
            1 + self.n_words / _SHORT_TEXT_WORDS
        )
        return np.where(self.ids < WORD_BUCKETS, normalized_counts, 1.0)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ``weights`` by hashed feature, ascending training ``grades`` and the ``thresholds`` between them."""

    weights: np.ndarray
    grades: tuple[float, ...]
    thresholds: tuple[float, ...]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory so that other corpora can be graded consistently."""
        feature_ids = self.weights.nonzero()[0]
        params = {
            "weights": self.weights[feature_ids],
            "grades": self.grades,
            "thresholds": self.thresholds,
        }
        row = {
            name: pa.array([values], pa.list_(pa.float64()))
            for name, values in params.items()
        }
        spark.createDataFrame(
            pa.table({"features": [feature_ids], **row})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        weights = np.zeros(N_FEATURES)
        weights[row.features] = row.weights
        return cls(weights, tuple(row.grades), tuple(row.thresholds))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the weighted sum of a text's features, or null if the text is null or blank."""
        add_package_to_worker_path(spark)
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def weighted_sum(features: Features) -> float:
            return (broadcast_weights.value[features.ids] * features.values()).sum()

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = [
                weighted_sum(text_features(text)) if text.strip() else None
                for text in iter_utf8_texts(texts)
            ]
            return pa.array(scores, pa.float64())

        return score_texts(text)

    def tail_probability(self, score: Column, grade: float) -> Column:
        """Return the probability of ``grade`` or higher. A model fitted on no ratings gives 1 for any non-null score."""
        n_lower_grades = sum(known_grade < grade for known_grade in self.grades)
        if 0 < n_lower_grades < len(self.grades):
            return (1 + F.tanh((score - self.thresholds[n_lower_grades - 1]) / 2)) / 2
        return F.when(score.isNotNull(), 0.0 if n_lower_grades else 1.0)

    def expected_grade(self, score: Column) -> Column:
        """Return the expected grade, or null if the model was fitted on no ratings."""
        lowest_grade = F.when(
            score.isNotNull(),
            F.lit(self.grades[0] if self.grades else None).cast("double"),
        )
        return sum(
            (
                (high - low) * self.tail_probability(score, high)
                for low, high in pairwise(self.grades)
            ),
            lowest_grade,
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_weights: int = 2048,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``ratings`` (``doc_id`` and a numeric ``grade``, higher is better) of the documents in ``docs``.

    At most ``max_examples`` rated documents are sampled by a hash of their id, and the ``max_weights`` most
    informative features are selected. Only those features of the sampled documents are collected to the driver.

    Ratings with a null id or grade, or without a text, are ignored. A document with multiple ratings gets its
    lowest grade, and documents are deduplicated by id.
    """
    rated_df = (
        ratings.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_df = F.broadcast(
        materialize(
            rated_df.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(max_examples),
            "ratings",
        )
    )
    texts_df = docs.select("doc_id", "text").join(sample_df, "doc_id", "left_semi")
    examples_df = materialize(
        map_texts(
            texts_df,
            lambda text: text_features(text.encode()).packed(),
            "codes array<int>, n_words int",
        )
        .filter(F.size("codes") > 0)
        .groupBy("doc_id")
        .agg(F.min(F.struct("codes", "n_words")).alias("text"))
        .join(sample_df, "doc_id")
        .select("doc_id", "grade", "text.*"),
        "examples",
    )
    totals_df = examples_df.groupBy("grade").agg(
        F.count("*"), F.sum(F.col("n_words") + 1)
    )
    totals = sorted(_GradeTotals(*row) for row in totals_df.collect())
    grades = tuple(total.grade for total in totals)
    weights = np.zeros(N_FEATURES)
    if len(grades) > MAX_GRADES:
        raise ValueError(
            f"the ratings have more than {MAX_GRADES} different grades; round them first"
        )
    if len(grades) < 2:
        return QualityModel(weights, grades, ())

    ranked_df = _prior_scales(examples_df, totals).orderBy(F.desc("scale"), "feature")
    feature_ids, scales = (
        column.to_numpy()
        for column in ranked_df.limit(max_weights).toArrow().sort_by("feature")
    )
    table = (
        examples_df.withColumn(
            "codes", _filter_packed_features(feature_ids, F.col("codes"))
        )
        .toArrow()
        .sort_by("doc_id")
    )
    code_lists = table["codes"].combine_chunks()
    rows = code_lists.value_parent_indices().to_numpy()
    features = Features.unpacked(
        code_lists.flatten().to_numpy(), table["n_words"].to_numpy()[rows]
    )
    levels = np.searchsorted(grades, table["grade"].to_numpy())
    weights[feature_ids], thresholds = fit_cumulative_logit(
        rows, feature_ids.searchsorted(features.ids), features.values(), levels, scales
    )
    return QualityModel(weights, grades, tuple(thresholds.tolist()))


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` for each input row.

    A document is kept if its probability of ``min_grade`` or higher is at least ``min_probability``. Null or
    blank texts get null predictions and are not kept. Duplicate rows and null ids are graded as usual.
    """
    score = F.col("score")
    tail_probability = model.tail_probability(score, min_grade)
    return docs.select(
        "doc_id", model.score(docs.sparkSession, F.col("text")).alias("score")
    ).withColumns(
        {
            "expected_grade": model.expected_grade(score),
            "tail_probability": tail_probability,
            "kept": F.coalesce(tail_probability >= min_probability, F.lit(False)),
        }
    )


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``grade_documents`` flags as ``kept``."""
    score = model.score(docs.sparkSession, F.col("text"))
    return docs.filter(model.tail_probability(score, min_grade) >= min_probability)


def text_features(text: bytes) -> Features:
    """Extract features from the whole text, sorted by ascending id."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    word_hashes = np.fromiter(map(crc32, words), np.uint32)
    prefixes = np.array(list(set(words)), "S8").view("<u8")
    stems = np.concatenate(
        [prefixes[prefixes >> 8 * size > 0] % (1 << 8 * size) for size in _STEM_BYTES]
    )
    trigrams = (
        word_hashes[:-2] * np.uint32(0x9E3779B1)
        + word_hashes[1:-1] * np.uint32(0x85EBCA6B)
        + word_hashes[2:]
    )
    repeat_counts = [
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        len(trigrams) - len(_sorted_unique(trigrams)),
    ]
    byte_class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = np.concatenate(
        [
            byte_class_counts / max(len(text), 1),
            np.divide(repeat_counts, max(len(word_hashes), 1)),
        ]
    )
    ratio_ids = WORD_BUCKETS + np.flatnonzero(ratios[:, None] > _RATIO_THRESHOLDS)
    bucket_ids = (
        np.concatenate(
            [_sorted_unique(word_hashes), stems * np.uint64(0x9E3779B97F4A7C15) >> 44]
        )
        % WORD_BUCKETS
    )
    ids = np.sort(
        np.concatenate([bucket_ids.astype(np.int32), ratio_ids], dtype=np.int32)
    )
    starts = run_starts(ids)
    return Features(ids[starts], run_lengths(starts, len(ids)), len(prefixes))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def _filter_packed_features(feature_ids: np.ndarray, codes: Column) -> Column:
    """Filter each text's packed features to those with an id in ``feature_ids``."""

    @F.arrow_udf("array<int>")
    def filter_codes(code_lists: pa.Array) -> pa.Array:
        is_selected = np.bincount(feature_ids, minlength=N_FEATURES) > 0
        rows = (row.values.to_numpy() for row in code_lists)
        return pa.array(
            [row[is_selected[row >> _COUNT_BITS]] for row in rows], pa.list_(pa.int32())
        )

    return filter_codes(codes)


class _GradeTotals(NamedTuple):
    """Totals for one grade: ``texts`` is the example count and ``size`` is the sum of ``n_words + 1`` over examples."""

    grade: float
    texts: int
    size: int


def _prior_scales(examples_df: DataFrame, totals: list[_GradeTotals]) -> DataFrame:
    """Compute the prior standard deviation (``scale``) per informative ``feature``. ``totals`` must ascend by grade.

    Words far outnumber examples, so the weights must be sparse. Each grade is compared with all higher grades.
    Common features are selected by information gain, and rare ones by whether they are markers for the grade.
    """
    scales = []
    for next_index, current in enumerate(totals[:-1], 1):
        scales += [
            _information_gain_scale(current, totals[next_index:]),
            _marker_scale(current, totals[next_index:]),
        ]
    code = F.col("code")
    return (
        examples_df.select("grade", "n_words", F.explode("codes").alias("code"))
        .withColumns(
            {
                "feature": F.shiftright(code, _COUNT_BITS),
                "count": code.bitwiseAND(_MAX_COUNT),
            }
        )
        .groupBy("feature")
        .agg(F.greatest(*scales).alias("scale"))
        .filter(F.col("scale") > 0)
    )


def _information_gain_scale(
    current: _GradeTotals, higher: list[_GradeTotals]
) -> Column:
    """Return an aggregate proportional to a feature's relative information gain for one grade versus higher grades."""

    def total_entropy(n_current: Column, n_higher: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log((n_current + n_higher) / n)).otherwise(0.0)
            for n in (n_current, n_higher)
        )

    n_current = F.count_if(F.col("grade") == current.grade)
    n_higher = F.count_if(F.col("grade") > current.grade)
    all_current = F.lit(current.texts)
    all_higher = F.lit(sum(total.texts for total in higher))
    gain = (
        total_entropy(all_current, all_higher)
        - total_entropy(n_current, n_higher)
        - total_entropy(all_current - n_current, all_higher - n_higher)
    )
    min_z_score = F.when(F.col("feature") < WORD_BUCKETS, _WORD_EVIDENCE).otherwise(
        _MEASURE_EVIDENCE
    )
    return F.when(
        2 * gain >= min_z_score**2,
        _INFORMATION_GAIN_SCALE * gain / total_entropy(all_current, all_higher),
    )


def _marker_scale(current: _GradeTotals, higher: list[_GradeTotals]) -> Column:
    """Return an aggregate proportional to the posterior probability that a feature is a marker for a grade.

    An ordinary word occurs in texts in proportion to their size. Within its grade, a marker follows an equal mixture
    of that distribution and a uniform one over texts, so an occurrence in a short text is stronger evidence.
    """
    size = F.col("n_words") + 1
    higher_size = sum(total.size for total in higher)
    total_size = current.size + higher_size
    current_log_ratio = F.log(
        _MARKER_PURITY * total_size * (0.5 / current.texts / size + 0.5 / current.size)
    )
    higher_log_ratio = math.log((1 - _MARKER_PURITY) * total_size / higher_size)
    log_ratio = F.when(F.col("grade") == current.grade, current_log_ratio).when(
        F.col("grade") > current.grade, higher_log_ratio
    )
    # Sum in integer thousandths so the result is order-independent and feature selection is deterministic.
    log_bayes_factor = F.sum(F.col("count") * (log_ratio * 1000).cast("long")) / 1000
    # Halve the log odds to account for near-duplicate examples, whose occurrences are not independent.
    posterior = (1 + F.tanh((log_bayes_factor - _MARKER_EVIDENCE) / 4)) / 2
    return F.when(posterior > 0.05, _MARKER_SCALE * posterior)
