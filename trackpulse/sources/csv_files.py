"""Read and write RFC 4180 CSV for external tools, preserving values on a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults would trim surrounding whitespace, escape quotes with a backslash and drop a NUL next to a quote.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_csv(rows: DataFrame, path: str) -> int:
    """Write CSV files with headers and return the row count. Nulls and empty strings both become empty fields."""
    rows.write.csv(path, emptyValue="", **_DIALECT)
    return read_csv(rows.sparkSession, [path], rows.schema).count()


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files written by ``write_csv``. Empty fields become null, and a malformed record fails the read."""
    return spark.read.csv(
        list(paths), schema, multiLine=True, mode="FAILFAST", **_DIALECT
    )
