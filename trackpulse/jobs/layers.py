"""Rebuild the bronze, silver and gold tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from trackpulse.functions.temporal import run_date
from trackpulse.jobs.steps import build_tables_concurrently, step
from trackpulse.plans.bronze import (
    BRONZE_MODELS,
    Bronze,
    TableReader,
    bronze_table,
    source_table,
)
from trackpulse.plans.gold import GOLD_MODELS
from trackpulse.plans.silver import tracks_silver
from trackpulse.sources.catalog import register_table
from trackpulse.sources.raw import read_raw
from trackpulse.sources.tables import TableFolder

SILVER = "tracks_silver"
# Table names by layer, in dependency order.
LAYERS = {
    "bronze": tuple(BRONZE_MODELS),
    "silver": (SILVER,),
    "gold": tuple(GOLD_MODELS),
}


def raw_sources(raw: TableFolder, *, missing_ok: bool = False) -> TableReader:
    """Return a reader that derives source tables directly from the raw tables, without a warehouse load."""
    return partial(source_table, partial(read_raw, raw, missing_ok=missing_ok))


def read_layer(read_table: TableReader, layer: str) -> dict[str, DataFrame]:
    """Return a layer's tables by name, using a folder's ``read``, ``spark.table`` or a database reader."""
    return {name: read_table(name) for name in LAYERS[layer]}


def refresh_layers(
    sources: TableReader,
    models: TableFolder,
    run_time: datetime,
    layers: Collection[str] = tuple(LAYERS),
    database: str | None = None,
) -> dict[str, int]:
    """Rebuild the given layers in ``models``, each from its stored upstream layer.

    Bronze is built from ``sources``: either ``raw_sources(folder)`` or a warehouse folder's ``read``. If a table
    fails, it keeps its previous version and downstream layers are not built. If ``database`` is set, each table
    is also registered in the Spark catalog as ``database.table``.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers: {', '.join(sorted(unknown))}")

    def build_model(name: str) -> DataFrame:
        if name in BRONZE_MODELS:
            return bronze_table(sources, name, run_time)
        if name == SILVER:
            return tracks_silver(Bronze(models.read), run_date(run_time))
        return GOLD_MODELS[name](models.read(SILVER))

    counts: dict[str, int] = {}
    for layer, tables in LAYERS.items():
        if layer in layers:
            counts |= build_tables_concurrently(
                models.spark,
                tables,
                lambda name: models.replace(name, build_model(name)),
            )
            for name in tables if database else ():
                with step(name):
                    register_table(models, name, database)
    return counts
