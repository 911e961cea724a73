"""Queries that load the warehouse and build the bronze, silver and gold tables."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.functions.temporal import run_date
from trackpulse.jobs import daily, layers, warehouse
from trackpulse.jobs.history import SilverHistory
from trackpulse.jobs.ingest import MERGED_TABLES, IngestJob
from trackpulse.jobs.steps import build_tables_concurrently
from trackpulse.operators.merge import union_tables
from trackpulse.plans import gold, quality, silver, totals
from trackpulse.plans.bronze import SOURCE_TABLES, Bronze, bronze_table
from trackpulse.queries.inputs import (
    MERGED_RUN_TIME,
    RUN_TIME,
    bronze_view,
    genre_groups_view,
    get_output_folder,
    silver_view,
    stored,
)
from trackpulse.sources.catalog import checked_identifier
from trackpulse.sources.jdbc import Database, embedded_database
from trackpulse.sources.tables import TableFolder


def deezer_charts_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return all chart rows, with normalised names."""
    return _materialize_bronze(
        spark, data_dir, output_dir, run_time, "deezer_charts_bronze"
    )


def deezer_genre_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return complete genre top-track records, with normalised names."""
    return _materialize_bronze(
        spark, data_dir, output_dir, run_time, "deezer_genre_bronze"
    )


def spotify_search_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return complete album search records, with normalised names and parsed dates."""
    return _materialize_bronze(
        spark, data_dir, output_dir, run_time, "spotify_search_bronze"
    )


def spotify_tracks_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return complete catalogue records, with normalised names, parsed dates and durations in seconds."""
    return _materialize_bronze(
        spark, data_dir, output_dir, run_time, "spotify_tracks_bronze"
    )


def youtube_clean_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return the cleaned videos that have a channel, with lowercase titles and UTC timestamps."""
    return _materialize_bronze(
        spark, data_dir, output_dir, run_time, "youtube_clean_bronze"
    )


def youtube_search_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return the video search results, with one normalised genre per video."""
    return _materialize_bronze(
        spark, data_dir, output_dir, run_time, "youtube_search_bronze"
    )


def unified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and combine catalogue, chart and genre tracks into one table, with fallback dates and a chart flag."""
    return silver.unified_tracks(bronze_view(spark, data_dir))


def track_video_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unified track to videos that match by title, or by artist channel within the time window."""
    return silver.track_video_matches(bronze_view(spark, data_dir))


def tracks_silver(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return the matches for valid tracks, with trend scores and virality labels."""
    return stored(silver_view(spark, data_dir, run_time), output_dir, layers.SILVER)


def artist_performance_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each artist's track count, mean engagement and mean trend score, top performers first."""
    artists_df = totals.artist_performance(bronze_view(spark, data_dir))
    return gold.sort_artist_performance(
        stored(artists_df, output_dir, "artist_performance_gold")
    )


def genre_trends_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return each genre's mean engagement and mean trend score for the run month."""
    trends_df = gold.genre_trends(genre_groups_view(spark, data_dir, run_time))
    return gold.sort_genre_trends(stored(trends_df, output_dir, "genre_trends_gold"))


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the six source tables as catalog tables in ``database`` and profile the loaded tables.

    The database defaults to ``trackpulse_sources``. Without ``output_dir`` the files are deleted when the
    application exits, so the default name gets a suffix unique to this run.
    """
    database = database or (
        "trackpulse_sources" if output_dir else f"trackpulse_sources_{uuid4().hex}"
    )
    sources = warehouse.whole_sources(TableFolder(spark, data_dir))
    warehouse.load_warehouse(sources, get_output_folder(spark, output_dir), database)
    return quality.table_profile(
        {name: spark.table(f"{database}.{name}") for name in SOURCE_TABLES}
    )


def publish_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy the six source tables to a database (a temporary embedded one by default) and return the loaded totals."""
    with nullcontext(database) if database else embedded_database(spark) as target_db:
        return warehouse.publish_database(
            spark, warehouse.whole_sources(TableFolder(spark, data_dir)), target_db
        )


def refresh_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    selected_layers: Collection[str] = tuple(layers.LAYERS),
) -> DataFrame:
    """Rebuild and write the bronze, silver and gold tables, then read them back and return their row counts."""
    models_folder = get_output_folder(spark, output_dir)
    layers.refresh_layers(
        layers.raw_sources(TableFolder(spark, data_dir)),
        models_folder,
        run_time,
        selected_layers,
    )
    count_dfs = [
        quality.row_counts(layers.read_layer(models_folder.read, layer)).withColumn(
            "layer", F.lit(layer)
        )
        for layer in selected_layers
    ]
    return union_tables(*count_dfs).select("table_name", "layer", "row_count")


def model_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "trackpulse_models",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the nine models as catalog tables in ``database`` and profile each column as read through the catalog.

    The tables are meant to be persistent, so by default the files go to the session's warehouse directory.
    """
    location = (
        output_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/{checked_identifier(database)}.db"
    )
    sources = layers.raw_sources(TableFolder(spark, data_dir))
    layers.refresh_layers(
        sources, TableFolder(spark, location), run_time, database=database
    )

    def profile_table(name: str, layer: str) -> DataFrame:
        profile_df = quality.column_profile(spark.table(f"{database}.{name}"))
        return profile_df.select(
            F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "*"
        )

    return union_tables(
        *[
            profile_table(name, layer)
            for layer, names in layers.LAYERS.items()
            for name in names
        ]
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = MERGED_RUN_TIME,
) -> DataFrame:
    """Run the daily pipeline, from landed responses to gold, and return the refreshed artist table."""
    data_folder = TableFolder(spark, data_dir)
    output_folder = get_output_folder(spark, output_dir)
    daily.daily_refresh(data_folder, data_folder, output_folder, run_time)
    return gold.sort_artist_performance(
        output_folder.child(daily.MODELS).read("artist_performance_gold")
    )


def genre_trends_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_run_time: datetime = RUN_TIME,
    merged_run_time: datetime = MERGED_RUN_TIME,
) -> DataFrame:
    """Write silver snapshots from before and after merging the landed responses, and return their genre trends."""
    data_folder = TableFolder(spark, data_dir)
    output_folder = get_output_folder(spark, output_dir)
    history = SilverHistory(output_folder.child(daily.HISTORY))
    merged_folder = output_folder.child(daily.RAW)
    IngestJob(data_folder, data_folder, merged_folder).run(
        [name for name in MERGED_TABLES if name != "deezer_albums"]
    )
    sources_by_date = {
        str(run_date(stored_run_time)): layers.raw_sources(data_folder),
        str(run_date(merged_run_time)): layers.raw_sources(
            merged_folder, missing_ok=True
        ),
    }

    def write_snapshot(iso_date: str) -> int:
        snapshot_date = date.fromisoformat(iso_date)
        return history.store(
            silver.tracks_silver(
                Bronze.computed(sources_by_date[iso_date]), snapshot_date
            ),
            snapshot_date,
        )

    build_tables_concurrently(spark, sources_by_date, write_snapshot)
    return gold.sort_genre_trends(gold.genre_trends(history.read()))


def _materialize_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime,
    name: str,
) -> DataFrame:
    sources = layers.raw_sources(TableFolder(spark, data_dir))
    return stored(bronze_table(sources, name, run_time), output_dir, name)
