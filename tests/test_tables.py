"""Tests for table storage, scratch space and CSV exports."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, executed_plan, collect_rows
from trackpulse.jobs.extracts import export_csv, read_csv_export
from trackpulse.sources import scratch
from trackpulse.sources.schemas import RAW_TABLES
from trackpulse.sources.search_cache import SEARCH_CACHE, read_genre, write_by_genre
from trackpulse.sources.tables import MissingTableError, TableFolder, write_parquet


def _to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_replace_supports_self_overwrite_with_schema_change(spark, output):
    assert output.replace("t", spark.range(3)) == 3
    for version in range(2, 7):
        output.replace(
            "t",
            output.read("t").select(
                (F.col("id") + 1).alias("id"), F.lit(version).alias("v")
            ),
        )
        assert output.current("t").number == version
    assert_same_rows(
        TableFolder(spark, output.root).read("t"), [(5, 6), (6, 6), (7, 6)]
    )


def test_failed_write_preserves_previous_version(spark, output):
    output.replace("t", spark.range(3))
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        output.replace("t", failing_df.toDF("id"))
    assert output.read("t").count() == 3
    assert output.superseded("t") == []


def test_uncommitted_write_is_not_visible(spark, output):
    def interrupt_before_commit(df, path):
        write_parquet(df, path)
        raise KeyboardInterrupt

    output.replace("t", spark.range(3))
    with pytest.raises(KeyboardInterrupt):
        output.replace("t", spark.range(9), writer=interrupt_before_commit)
    assert output.read("t").count() == 3
    assert output.replace("t", spark.range(9)) == output.read("t").count() == 9


def test_concurrent_write_conflict_fails_later_commit(spark, output):
    def write_after_concurrent_commit(df, path):
        TableFolder(spark, output.root).replace("t", spark.range(1))
        return write_parquet(df, path)

    with pytest.raises(FileExistsError):
        output.replace("t", spark.range(9), writer=write_after_concurrent_commit)
    assert output.read("t").count() == 1


def test_empty_df_replaces_table_unless_skip_empty_is_set(spark, output):
    assert output.replace("t", spark.range(0), skip_empty=True) == 0
    assert not output.exists("t")
    output.replace("t", spark.range(3))
    output.replace("t", spark.range(0), skip_empty=True)
    assert output.read("t").count() == 3
    output.replace("t", spark.range(0))
    assert output.read("t").count() == 0


def test_missing_table_raises_unless_missing_ok_is_set(output):
    schema = RAW_TABLES["deezer_charts"]
    assert output.read("absent", schema, missing_ok=True).schema == schema
    with pytest.raises(MissingTableError, match="absent"):
        output.read("absent", schema)


def test_cleanup_removes_only_superseded_folders_from_current_run(spark, output):
    TableFolder(spark, output.root).replace("t", spark.range(1))
    previous_run_paths = output.paths("t")
    output.replace("t", spark.range(2))
    output.replace("t", spark.range(3))
    output.remove_own_superseded("t", keep_versions=1)
    assert output.superseded("t", keep_versions=1) == previous_run_paths
    assert output.read("t").count() == 3


def test_read_genre_filters_cache_with_partition_pruning(spark, output):
    genres = ["pop", " Pop ", "r&b", "音楽/%", "x" * 300, "", None]
    cache_df = spark.createDataFrame(
        [("v", genre) for genre in genres], "video_id string, genre string"
    )
    output.replace(SEARCH_CACHE, cache_df, writer=write_by_genre)
    for genre in genres:
        assert collect_rows(read_genre(output, genre)) == [("v", genre)]
    assert (
        "= genre_pop)"
        in executed_plan(read_genre(output, "pop")).split("PartitionFilters")[1]
    )


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    root = _to_local_path(scratch.checkpoint_root(spark))
    files = scratch.materialize(spark.range(3), "test").inputFiles()
    assert files and all(_to_local_path(file).is_relative_to(root) for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(mock_session)
    mock_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.checkpoint_root(mock_session) == "hdfs:///shared"


def test_csv_is_readable_by_other_tools_and_round_trips(spark, output):
    texts = [
        " padded\t",
        'say "hi", ok',
        '"',
        "back\\slash\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#1",
        "null",
        "é🔥",
    ]
    rows = [(text, text) for text in [*texts, " ", "x" * 100_000]] + [
        ("", None),
        ("a", "b"),
    ]
    export_csv(spark.createDataFrame(rows, "a string, b string"), output, "t")
    assert_same_rows(read_csv_export(output, "t"), [(a or None, b) for a, b in rows])

    parsed_rows = []
    for file in _to_local_path(output.paths("t")[0]).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["a", "b"]
        parsed_rows += map(tuple, records)
    assert_same_rows(parsed_rows, [(a, b or "") for a, b in rows])


def test_csv_round_trips_random_special_characters(spark, output):
    rng = random.Random(0)
    characters = "a ,\"'\\#\t\r\n\0\x1f\ufeff\u2028"
    rows = [
        tuple(
            "".join(rng.choices(characters, k=rng.randrange(5))) or None for _ in "ab"
        )
        for _ in range(5000)
    ]
    export_csv(spark.createDataFrame(rows, "a string, b string"), output, "t")
    assert_same_rows(read_csv_export(output, "t"), rows)


def test_csv_export_overwrites_previous_unless_input_is_empty(spark, output):
    for row_count in (5, 2, 0):
        export_csv(spark.range(row_count), output, "t")
    assert_same_rows(read_csv_export(output, "t"), [(0,), (1,)])
