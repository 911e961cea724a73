"""Validate the raw tables and quarantine rows that the bronze layer would silently drop."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackpulse.jobs.steps import build_tables_concurrently
from trackpulse.operators.merge import union_tables
from trackpulse.plans.bronze import REQUIRED_COLUMNS
from trackpulse.plans.quality import audit_table, rejected_rows
from trackpulse.sources.raw import read_raw_whole
from trackpulse.sources.tables import TableFolder

QUARANTINE = "quarantine"


def audit_sources(raw: TableFolder, output: TableFolder) -> DataFrame:
    """Validate each table's schema, overwrite the quarantine table, and return counts per table."""
    tables = build_tables_concurrently(
        raw.spark, REQUIRED_COLUMNS, lambda name: read_raw_whole(raw, name)
    )
    output.replace(
        QUARANTINE,
        union_tables(*[rejected_rows(name, df) for name, df in tables.items()]),
    )
    return union_tables(*[audit_table(name, df) for name, df in tables.items()])
