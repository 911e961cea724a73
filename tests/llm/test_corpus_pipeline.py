import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text
from tests.support import assert_same_rows, collect_rows
from trackpulse.llm.queries import CLEAN, graded_ratings, read_table
from trackpulse.llm.tokenizing import decode
from trackpulse.sources.scratch import materialize


def stage_results(spark, docs, data_dir):
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_transforms_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    selected_df, line_deduped_df, deduped_df, mixed_df, tokens_df = stage_results(
        spark, docs, sample_dir
    )

    selected_texts = dict(collect_rows(selected_df, "doc_id", "text"))
    grades = collect_rows(graded_ratings(read_table(spark, sample_dir, "labels")))
    assert sum(
        (doc_id in selected_texts) == (grade == CLEAN) for doc_id, grade in grades
    ) >= 0.98 * len(grades)

    line_deduped_rows = collect_rows(line_deduped_df, "doc_id", "text", "n_chars")
    line_counts = Counter(
        line
        for _, text, _ in line_deduped_rows
        for line in text.split("\n")
        if line.strip()
    )
    assert max(line_counts.values()) == 1
    assert all(
        n_chars == len(text) <= len(selected_texts[doc_id])
        for doc_id, text, n_chars in line_deduped_rows
    )

    copy_counts = Counter(collect_rows(mixed_df, "doc_id", "text", "n_chars"))
    assert (
        set(copy_counts)
        < set(collect_rows(deduped_df, "doc_id", "text", "n_chars"))
        <= set(line_deduped_rows)
    )
    assert max(copy_counts.values()) in (2, 3)

    assert_same_rows(decode(tokens_df), collect_rows(mixed_df, "doc_id", "text"))
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), tokens_df)


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        return name, lambda spark, docs, data_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    failing_stage = make_stage("odd", "assert_true(doc_id < 5, 'stop') IS NULL")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("few", "doc_id < 9"), failing_stage]
    )
    with pytest.raises(PySparkException, match="stop"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    corpus_pipeline.STAGES[1] = make_stage("odd", "doc_id % 2 = 1")
    result = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert started_stages == ["few", "odd", "odd"]
    assert_same_rows(collect_rows(result, "doc_id"), [(1,), (3,), (5,), (7,)])


@pytest.fixture
def no_labels(tmp_path):
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(schema.empty_table(), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_all_stages_handle_edge_case_rows(spark, no_labels):
    text = random_text(random.Random(0), 20_000)
    rewrapped = text.replace(" ", "\n", 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (21, f"Hello there {rewrapped}"),
        (None, "no id at all"),
    ]
    rows.append((22, text.replace(" ", "\t")))
    *_, deduped_df, _, tokens_df = stage_results(
        spark, create_documents_df(spark, rows), no_labels
    )
    # Line dedup removes the long line of document 21 as a near duplicate. Document 22 has the same words but
    # exceeds the edit distance threshold, so SimHash dedup drops it instead.
    assert_same_rows(
        collect_rows(deduped_df, "doc_id"),
        [(4,), (5,), (6,), (7,), (20,), (21,), (None,)],
    )
    assert (
        dict(collect_rows(deduped_df, "doc_id", "text"))[21]
        == f"Hello there {text.split()[0]}"
    )
    assert_same_rows(decode(tokens_df), collect_rows(deduped_df, "doc_id", "text"))


def test_preserves_extra_columns_of_any_type(spark, no_labels):
    values = [
        "timestamp'2024-06-15 15:30'",
        "map('k', array(1))",
        "named_struct('a', 1.5)",
        "NULL",
        "interval 1 day",
    ]
    columns = [f"{value} AS column_{i}" for i, value in enumerate(values)]
    docs = create_documents_df(spark, [(1, "one text"), (2, "and another")]).selectExpr(
        "int(doc_id)", "text", "source", *columns
    )
    result = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, result, no_labels)
    assert result.dtypes == docs.dtypes
    assert sorted(result.collect()) == sorted(docs.collect())


def test_line_dedup_cleans_up_shuffle_files(spark, no_labels):
    rng = random.Random(1)
    docs = create_documents_df(
        spark, [(doc_id, random_text(rng, 150)) for doc_id in range(2000)]
    )
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    deduped_df = corpus_pipeline.dedup_lines(spark, docs, no_labels)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < 100_000
    )
    assert deduped_df.count() == 2000


def test_all_stages_handle_empty_input(spark, no_labels):
    assert all(
        result.isEmpty()
        for result in stage_results(spark, create_documents_df(spark, []), no_labels)
    )
