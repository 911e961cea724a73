"""Data quality queries for the raw tables and landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackpulse.jobs.audit import audit_sources
from trackpulse.plans import quality
from trackpulse.queries.inputs import bronze_view, get_output_folder, load_responses
from trackpulse.sources.raw import read_raw_with_origin
from trackpulse.sources.responses import PLATFORMS
from trackpulse.sources.schemas import RAW_TABLES
from trackpulse.sources.tables import TableFolder


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and column names of each existing raw table."""
    raw_folder = TableFolder(spark, data_dir)
    return quality.table_profile(
        {name: raw_folder.read(name) for name in RAW_TABLES if raw_folder.exists(name)}
    )


def source_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that bronze would drop, and count rejects, duplicate ids and invalid dates per table."""
    return audit_sources(
        TableFolder(spark, data_dir), get_output_folder(spark, output_dir)
    )


def album_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and stored track counts to find albums left incomplete by failed page requests."""
    albums = read_raw_with_origin(TableFolder(spark, data_dir), "spotify_search")
    return quality.album_completeness(albums, bronze_view(spark, data_dir).catalogue)


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of failed, late and duplicate responses per platform and endpoint."""
    return quality.response_health(_load_all_responses(spark, data_dir))


def unrecovered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed requests with no successful retry in the same run, so they can be refetched."""
    return quality.unrecovered_requests(_load_all_responses(spark, data_dir))


def _load_all_responses(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        platform: load_responses(spark, data_dir, platform) for platform in PLATFORMS
    }
