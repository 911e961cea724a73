"""End-to-end daily pipeline, from landed responses to the gold tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from trackpulse.functions.temporal import run_date
from trackpulse.jobs.history import SilverHistory
from trackpulse.jobs.ingest import CLEAN_VIDEOS, IngestJob, store_clean_videos
from trackpulse.jobs.layers import SILVER, refresh_layers
from trackpulse.jobs.warehouse import load_warehouse
from trackpulse.sources.raw import read_raw
from trackpulse.sources.tables import TableFolder

# Output subfolders of a daily run, in write order.
RAW = "raw"
WAREHOUSE = "warehouse"
MODELS = "models"
HISTORY = "silver_history"


def daily_refresh(
    landing: TableFolder,
    stored: TableFolder,
    output: TableFolder,
    run_time: datetime,
    *,
    database: str | None = None,
    keep_history: bool = False,
) -> dict[str, dict[str, int]]:
    """Run the merge, clean, load and model stages, and return row counts by subfolder and table.

    Each stage starts only after the previous one succeeds and atomically overwrites its tables with rows that
    depend only on its inputs, so an interrupted run is safe to retry. To load incrementally from the previous
    day, pass the ``raw`` subfolder of ``output`` as ``stored``.

    ``database`` registers the sources and models in the catalog. ``keep_history`` saves the day's silver snapshot.
    """
    raw, warehouse, models = map(output.child, (RAW, WAREHOUSE, MODELS))
    ingest_counts = IngestJob(stored, landing, raw).run()
    clean_counts = store_clean_videos(
        read_raw(raw, "youtube_videos", missing_ok=True), raw
    )
    warehouse_counts = load_warehouse(
        partial(_read_merged_source, raw), warehouse, database, together=True
    )
    model_counts = refresh_layers(warehouse.read, models, run_time, database=database)
    counts = {
        RAW: ingest_counts | clean_counts,
        WAREHOUSE: warehouse_counts,
        MODELS: model_counts,
    }
    if keep_history:
        history = SilverHistory(output.child(HISTORY))
        snapshot_date = run_date(run_time)
        counts[HISTORY] = {
            snapshot_date.isoformat(): history.store(models.read(SILVER), snapshot_date)
        }
    return counts


def _read_merged_source(raw: TableFolder, name: str) -> DataFrame:
    """Read a source table from this run. Empty merges skip the write, so a missing merged table is read as empty."""
    return (
        raw.read(name) if name == CLEAN_VIDEOS else read_raw(raw, name, missing_ok=True)
    )
