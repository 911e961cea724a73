"""Dated snapshots of the silver table, which is overwritten on refresh and so covers only one month."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.sources.tables import MissingTableError, TableFolder


@dataclass(frozen=True)
class SilverHistory:
    """Snapshot table with one independently overwritten partition per analysis date."""

    folder: TableFolder

    def store(self, silver: DataFrame, analysis_date: date) -> int:
        """Overwrite only the snapshot for ``analysis_date``. The write fails if any row has a different date."""
        date_col = F.col("analysis_date")
        error = F.raise_error(
            f"the snapshot of {analysis_date} holds a row of another date"
        )
        validated = silver.withColumn(
            "analysis_date",
            F.when(date_col == analysis_date, date_col).otherwise(error),
        )
        return self.folder.replace(analysis_date.isoformat(), validated)

    def dates(self) -> list[date]:
        return [date.fromisoformat(name) for name in self.folder.names()]

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read snapshots from ``first`` to ``last`` inclusive in one scan, without listing files for other dates."""
        names = [day.isoformat() for day in self.dates() if first <= day <= last]
        if not names:
            raise MissingTableError(
                f"no snapshots from {first} to {last} in {self.folder.root}"
            )
        paths = [path for name in names for path in self.folder.paths(name)]
        return self.folder.spark.read.schema(
            self.folder.current(names[-1]).schema
        ).parquet(*paths)
