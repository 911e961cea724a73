"""Command-line interface with one subcommand per job, for use with cron or any other scheduler."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.jobs import (
    audit,
    catch_up,
    daily,
    extracts,
    ingest,
    layers,
    migration,
    warehouse,
)
from trackpulse.plans import dashboard
from trackpulse.queries.registry import all_queries
from trackpulse.session import build_session
from trackpulse.sources.jdbc import Database
from trackpulse.sources.raw import read_raw_whole
from trackpulse.sources.tables import TableFolder
from trackpulse.streaming import aggregates, raw_tables

STREAMS = {
    stream.name: stream
    for stream in (
        raw_tables.ChartStream,
        raw_tables.GenreTrackStream,
        raw_tables.AlbumStream,
        raw_tables.AlbumTrackStream,
        raw_tables.VideoStream,
        raw_tables.VideoGenreStream,
        aggregates.DailyEngagementStream,
        aggregates.ArtistPerformanceStream,
    )
}

# Help text for the table folder options. Their values are passed to commands as ``TableFolder`` instances.
_FOLDER_HELP = {
    "landing": "folder with <platform>_responses.parquet",
    "stored": "folder with the raw tables to start from",
    "raw": "folder with the raw tables",
    "input": "folder with the tables to read",
    "models": "folder with the bronze, silver and gold tables",
    "output": "folder to write to",
}
_SHOWN_ROWS = 20

Options = argparse.Namespace
# A command returns a DataFrame to show, row counts to print as JSON, or None.
Command = Callable[[SparkSession, Options], DataFrame | dict | None]


def run_daily(spark: SparkSession, options: Options) -> dict:
    """Run the daily pipeline, from landed responses to the gold tables."""
    return daily.daily_refresh(
        options.landing,
        options.stored,
        options.output,
        options.run_time,
        database=options.database,
        keep_history=options.keep_history,
    )


def run_ingest(spark: SparkSession, options: Options) -> dict:
    """Merge landed responses into the raw tables."""
    return ingest.IngestJob(options.stored, options.landing, options.output).run(
        options.tables
    )


def run_catch_up(spark: SparkSession, options: Options) -> dict:
    """Backfill any number of days of landed responses and record each day's changes."""
    return catch_up.CatchUpJob(options.stored, options.landing, options.output).run()


def run_clean(spark: SparkSession, options: Options) -> dict:
    """Write the video table with cleaned titles."""
    return ingest.store_clean_videos(
        read_raw_whole(options.raw, "youtube_videos"), options.output
    )


def run_load(spark: SparkSession, options: Options) -> dict:
    """Overwrite the six source tables in the warehouse."""
    return warehouse.load_warehouse(
        warehouse.whole_sources(options.raw), options.output, options.database
    )


def run_publish(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the six source tables to the PostgreSQL database configured by the PG* environment variables."""
    database = Database.postgres(schema=options.schema)
    return warehouse.publish_database(
        spark, warehouse.whole_sources(options.raw), database
    )


def run_publish_models(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the bronze, silver and gold tables to PostgreSQL for use by dashboards."""
    table_names = [name for layer in options.layers for name in layers.LAYERS[layer]]
    return warehouse.publish_database(
        spark,
        options.models.read,
        Database.postgres(schema=options.schema),
        table_names,
    )


def run_layers(spark: SparkSession, options: Options) -> dict:
    """Rebuild the bronze, silver and gold tables."""
    sources = (
        options.input.read
        if options.from_warehouse
        else layers.raw_sources(options.input)
    )
    return layers.refresh_layers(
        sources, options.output, options.run_time, options.layers, options.database
    )


def run_dashboard(spark: SparkSession, options: Options) -> dict:
    """Write the data extract for each dashboard chart."""
    return extracts.write_dashboard_extracts(
        options.models.read, options.output, options.genres
    )


def run_records(spark: SparkSession, options: Options) -> None:
    """Print the highest-scoring silver rows, one JSON object per line."""
    top_records_df = dashboard.export_records(
        options.models.read(layers.SILVER), options.limit
    )
    print("\n".join(row.record for row in top_records_df.collect()))


def run_preview(spark: SparkSession, options: Options) -> DataFrame:
    """Show the first rows and the row count of any table."""
    df = dashboard.filter_genres(options.input.read(options.table), options.genres)
    return dashboard.preview(
        df, [F.asc_nulls_last(column) for column in df.columns], _SHOWN_ROWS
    )


def run_csv(spark: SparkSession, options: Options) -> dict:
    """Export any table as CSV."""
    row_count = extracts.export_csv(
        options.input.read(options.table).drop("origin"), options.output, options.table
    )
    return {
        "rows": row_count,
        "folder": options.output.paths(options.table)[0] if row_count else None,
    }


def run_fetch_list(spark: SparkSession, options: Options) -> dict:
    """Write fetch requests for videos with missing details."""
    return {
        "videos": extracts.write_fetch_requests(
            options.raw, options.landing, options.output
        ).count()
    }


def run_audit(spark: SparkSession, options: Options) -> DataFrame:
    """Validate the raw tables and quarantine incomplete rows."""
    return audit.audit_sources(options.raw, options.output)


def run_import(spark: SparkSession, options: Options) -> dict:
    """Convert Parquet files written by pandas into raw tables."""
    return migration.import_pandas_files(options.input, options.output)


def run_stream(spark: SparkSession, options: Options) -> dict | None:
    """Incrementally update one table as response files arrive."""
    stream = STREAMS[options.table](options.stored, options.output)
    stream.start(
        stream.landing_folder(options.landing), options.files_per_batch, options.every
    ).awaitTermination()
    if options.snapshot_to:
        return {
            stream.name: TableFolder(spark, options.snapshot_to).replace(
                stream.name, stream.table()
            )
        }
    return None


def run_query(spark: SparkSession, options: Options) -> DataFrame | dict:
    """Run one query over a folder of raw tables and landed responses."""
    result = all_queries()[options.name](spark, options.input.root)
    if options.save_to:
        return {
            options.name: TableFolder(spark, options.save_to).replace(
                options.name, result
            )
        }
    return result


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackpulse", description="Cross-platform music analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *folder_options: str
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folder_options:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        return subparser.add_argument

    run_time_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "ISO 8601 time, UTC unless it has an offset (default: now)",
    }
    database_kwargs = {"help": "catalog database in which to name the written tables"}
    schema_kwargs = {"help": "existing database schema to publish into"}
    layers_kwargs = {
        "nargs": "+",
        "choices": list(layers.LAYERS),
        "default": list(layers.LAYERS),
    }

    add_argument = add_command("daily", run_daily, "landing", "stored", "output")
    add_argument("--run-time", **run_time_kwargs)
    add_argument("--database", **database_kwargs)
    add_argument(
        "--keep-history",
        action="store_true",
        help="also store the day's silver snapshot",
    )

    add_argument = add_command("ingest", run_ingest, "landing", "stored", "output")
    add_argument(
        "--tables",
        nargs="+",
        choices=ingest.MERGED_TABLES,
        default=ingest.MERGED_TABLES,
    )

    add_command("catch-up", run_catch_up, "landing", "stored", "output")
    add_command("clean", run_clean, "raw", "output")

    add_argument = add_command("load", run_load, "raw", "output")
    add_argument("--database", **database_kwargs)

    add_argument = add_command("publish", run_publish, "raw")
    add_argument("--schema", **schema_kwargs)

    add_argument = add_command("publish-models", run_publish_models, "models")
    add_argument("--schema", **schema_kwargs)
    add_argument("--layers", **layers_kwargs)

    add_argument = add_command("layers", run_layers, "input", "output")
    add_argument("--run-time", **run_time_kwargs)
    add_argument("--layers", **layers_kwargs)
    add_argument("--database", **database_kwargs)
    add_argument(
        "--from-warehouse",
        action="store_true",
        help="the input is a warehouse, not raw tables",
    )

    add_argument = add_command("dashboard", run_dashboard, "models", "output")
    add_argument(
        "--genres", nargs="*", default=(), help="genres to select (default: every row)"
    )

    add_argument = add_command("records", run_records, "models")
    add_argument("--limit", type=int, default=10)

    add_argument = add_command("preview", run_preview, "input")
    add_argument("table")
    add_argument(
        "--genres", nargs="*", default=(), help="genres to select, for the silver table"
    )

    add_argument = add_command("csv", run_csv, "input", "output")
    add_argument("table")

    add_command("fetch-list", run_fetch_list, "raw", "landing", "output")
    add_command("audit", run_audit, "raw", "output")
    add_command("import", run_import, "input", "output")

    add_argument = add_command("stream", run_stream, "landing", "stored", "output")
    add_argument("table", choices=list(STREAMS))
    add_argument("--every", help='keep running at this interval, such as "1 minute"')
    add_argument("--files-per-batch", type=int, default=1000)
    add_argument(
        "--snapshot-to",
        help="folder in which to store the final table for the batch jobs",
    )

    add_argument = add_command("query", run_query, "input")
    add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_argument(
        "--save-to",
        help="folder in which to store the result instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trackpulse").setLevel(logging.INFO)
    spark = build_session(master=options.master)
    for name in _FOLDER_HELP.keys() & vars(options).keys():
        setattr(options, name, TableFolder(spark, getattr(options, name)))
    result = options.run(spark, options)
    if isinstance(result, DataFrame):
        result.show(_SHOWN_ROWS, truncate=60)
    elif result is not None:
        print(json.dumps(result, indent=2))
