"""Shared inputs, defaults and I/O helpers for the queries."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from trackpulse.functions.temporal import run_date
from trackpulse.jobs.ingest import IngestJob
from trackpulse.jobs.layers import raw_sources
from trackpulse.plans.bronze import Bronze
from trackpulse.plans.silver import tracks_silver
from trackpulse.plans.totals import silver_by_genre
from trackpulse.sources.raw import read_raw
from trackpulse.sources.responses import read_responses
from trackpulse.sources.scratch import create_scratch_folder
from trackpulse.sources.tables import TableFolder

# Queries default to fixed run times to keep results deterministic: one for the raw
# tables as stored, and one a month later for the tables with all landed responses merged in.
RUN_TIME = datetime(2024, 6, 15, 15, 30, tzinfo=UTC)
MERGED_RUN_TIME = datetime(2024, 7, 15, 15, 30, tzinfo=UTC)

# The dashboard's default genre selection.
SELECTED_GENRES = ("pop", "rock", "hip hop")


def get_output_folder(spark: SparkSession, output_dir: str | None) -> TableFolder:
    return TableFolder(spark, output_dir or create_scratch_folder(spark, "output"))


def load_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(TableFolder(spark, data_dir), name)


def load_responses(spark: SparkSession, data_dir: str, platform: str) -> DataFrame:
    return read_responses(TableFolder(spark, data_dir), platform)


def bronze_view(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> Bronze:
    """Return the bronze tables as lazy plans over the raw tables."""
    return Bronze.computed(raw_sources(TableFolder(spark, data_dir)), run_time)


def silver_view(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the silver table as a lazy plan over the raw tables, so a report shuffles only the columns it uses."""
    return tracks_silver(bronze_view(spark, data_dir, run_time), run_date(run_time))


def genre_groups_view(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return silver rows pre-aggregated into weighted genre groups, for reports that only need counts or averages."""
    return silver_by_genre(bronze_view(spark, data_dir, run_time), run_date(run_time))


def merged_bronze_view(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> Bronze:
    """Merge all landed responses into scratch copies of the given raw tables and return bronze plans over them."""
    data_folder = TableFolder(spark, data_dir)
    merged_folder = get_output_folder(spark, None)
    IngestJob(data_folder, data_folder, merged_folder).run(tables)
    return Bronze.computed(raw_sources(merged_folder, missing_ok=True), MERGED_RUN_TIME)


def stored(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite a table in the output folder and read it back."""
    output_folder = get_output_folder(df.sparkSession, output_dir)
    output_folder.replace(name, df)
    return output_folder.read(name)
