"""Read the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.origin import stored_origin
from trackpulse.sources.schemas import (
    ORIGIN,
    RAW_TABLES,
    SEQ,
    check_raw_schema,
    extend_schema,
)
from trackpulse.sources.tables import TableFolder


def read_raw(tables: TableFolder, name: str, *, missing_ok: bool = False) -> DataFrame:
    """Read the declared data columns of a raw table."""
    schema = RAW_TABLES[name]
    return tables.read(name, schema, missing_ok=missing_ok).select(schema.names)


def read_raw_whole(tables: TableFolder, name: str) -> DataFrame:
    """Read all columns of a raw table, including undeclared ones, and validate it against the declared schema."""
    df = tables.read(name)
    check_raw_schema(name, df.schema)
    return df


def read_raw_with_origin(
    tables: TableFolder, name: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read a raw table with each row's ``origin``, deriving it from ``seq`` if no earlier merge stored one."""
    schema = RAW_TABLES[name]
    df = tables.read(name, extend_schema(schema, SEQ, ORIGIN), missing_ok=missing_ok)
    origin = F.coalesce(F.col(ORIGIN.name), stored_origin(F.col(SEQ.name)))
    return df.select(*schema.names, origin.alias(ORIGIN.name))
