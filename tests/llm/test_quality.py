import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text
from tests.support import assert_same_rows, collect_rows
from trackpulse.llm.ordinal import fit_cumulative_logit
from trackpulse.llm.quality import (
    QualityModel,
    fit_quality_model,
    grade_documents,
    select_documents,
)
from trackpulse.llm.queries import CLEAN, JUNK, TOXIC, graded_ratings, read_table


def create_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def rated_corpus():
    """Generate synthetic texts of grade 1 (uppercase with "!!"), 3 (with a marker word) and 4 (unmodified)."""
    rng = random.Random(0)
    styles = {
        1: lambda text: text.upper().replace(" ", "!! "),
        3: lambda text: f"{text} spoiler",
        4: str,
    }
    grades = [rng.choice([1, 3, 4, 4]) for _ in range(400)]
    return [
        (doc_id, styles[grade](random_text(rng, rng.randint(10, 80))), grade)
        for doc_id, grade in enumerate(grades)
    ]


def test_cumulative_logit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.choice([0, 0, 0, 0.5, 2], (20_000, 4))
    levels = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    indices = features.nonzero()
    fitted_weights, fitted_thresholds = fit_cumulative_logit(
        *indices, features[indices], levels, np.full(4, 100.0)
    )
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_cross_validation_meets_min_accuracy_per_grade(spark, data_root):
    min_accuracy = {JUNK: 0.97, TOXIC: 0.95, CLEAN: 0.99}
    docs = read_table(spark, str(data_root / "sf0.1"), "documents")
    ratings = graded_ratings(read_table(spark, str(data_root / "sf0.1"), "labels"))
    is_correct = (F.col("kept") == (F.col("grade") == CLEAN)).cast("double")
    accuracies = []
    for fold in range(4):
        is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == fold
        predictions = grade_documents(
            docs, fit_quality_model(docs, ratings.filter(~is_held_out)), CLEAN
        )
        by_grade = predictions.join(ratings.filter(is_held_out), "doc_id").groupBy(
            "grade"
        )
        summary = sorted(
            collect_rows(by_grade.agg(F.avg(is_correct), F.avg("expected_grade")))
        )
        assert [grade for grade, _, _ in summary] == [JUNK, TOXIC, CLEAN]
        for grade, accuracy, expected_grade in summary:
            assert accuracy >= min_accuracy[grade] and expected_grade == pytest.approx(
                grade, abs=0.3
            )
        accuracies.append([accuracy for _, accuracy, _ in summary])
    assert np.mean(accuracies, axis=0).min() >= 0.97


def test_saved_model_trained_on_small_sample_generalizes_to_unseen_corpus(
    spark, data_root, sample_dir, tmp_path
):
    train_ratings = graded_ratings(read_table(spark, sample_dir, "labels"))
    fit_quality_model(read_table(spark, sample_dir, "documents"), train_ratings).save(
        spark, str(tmp_path / "model")
    )
    eval_dir = str(data_root / "sf0.1")
    model = QualityModel.load(spark, str(tmp_path / "model"))
    eval_docs = read_table(spark, eval_dir, "documents").join(
        read_table(spark, sample_dir, "documents"), "text", "anti"
    )
    eval_ratings = graded_ratings(read_table(spark, eval_dir, "labels"))
    by_grade = (
        grade_documents(eval_docs, model, CLEAN)
        .join(eval_ratings, "doc_id")
        .groupBy("grade")
    )
    keep_rates = dict(collect_rows(by_grade.agg(F.avg(F.col("kept").cast("double")))))
    assert (
        keep_rates[JUNK] <= 0.03
        and keep_rates[TOXIC] <= 0.15
        and keep_rates[CLEAN] >= 0.99
    )


def test_uninformative_features_yield_constant_prediction(spark, tmp_path):
    docs = create_documents_df(
        spark, [(doc_id, "the same text") for doc_id in range(4)]
    )
    fit_quality_model(
        docs, create_ratings_df(spark, [(0, 0), (1, 1), (2, 1), (3, 1)])
    ).save(spark, str(tmp_path / "model"))
    predictions = grade_documents(
        docs, QualityModel.load(spark, str(tmp_path / "model")), min_grade=1
    )
    assert (
        collect_rows(predictions, "expected_grade", "kept")
        == [(pytest.approx(0.75, abs=0.01), True)] * 4
    )


def test_model_fit_on_capped_sample_is_deterministic_and_filters_by_grade(spark):
    corpus = rated_corpus()
    docs = create_documents_df(spark, [row[:2] for row in corpus])
    ratings = create_ratings_df(
        spark,
        [(doc_id, grade) for doc_id, _, grade in corpus]
        + [(None, 1), (3, None), (999, 1)],
    )
    model = fit_quality_model(docs, ratings, max_examples=200)
    assert model.grades == (1, 3, 4) and model.thresholds[0] < model.thresholds[1]
    assert np.array_equal(
        model.weights,
        fit_quality_model(docs.union(docs).repartition(3), ratings, 200).weights,
    )
    for min_grade in (2, 4, 5):
        selected = select_documents(docs, model, min_grade)
        assert selected.dtypes == docs.dtypes
        assert_same_rows(
            collect_rows(selected, "doc_id"),
            [row[:1] for row in corpus if row[2] >= min_grade],
        )


@pytest.mark.parametrize(
    ("given", "is_kept"), [([], True), ([(4, 2), (5, 2)], True), ([(4, 0)], False)]
)
def test_grades_edge_case_texts_with_no_ratings_or_single_grade(spark, given, is_kept):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "word " * 300_000), (4, "one")]
    docs = create_documents_df(spark, rows)
    predictions = grade_documents(
        docs, fit_quality_model(docs, create_ratings_df(spark, given)), min_grade=2
    )
    expected = [
        (doc_id, is_kept and bool(text and text.strip())) for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(predictions, "doc_id", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert (
        select_documents(
            docs, fit_quality_model(docs, create_ratings_df(spark, [(1, 1)])), 1
        ).count()
        == 0
    )
