"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it before the new data is written, so a failed job would lose the table.
Each write therefore goes to a new folder and is then committed by writing a small manifest::

    <root>/<table>/data-<id>/...             data files
    <root>/<table>/_versions/00000007.json   manifest listing the data folders in version 7

A table without a manifest is read from ``<root>/<table>.parquet``, where collected source files land.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackpulse.sources.filesystem import FileSystem, ManagedFolder

log = logging.getLogger(__name__)

# Most tables are dominated by IDs and names, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"
# Parquet v2 pages encode string lengths separately from string bytes, so both compress better.
_PARQUET_WRITER_OPTIONS = {"parquet.writer.version": "v2"}

# Writes a DataFrame to a new folder and returns the row count.
Writer = Callable[[DataFrame, str], int]


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


class Part(NamedTuple):
    """One data folder of a table and its row count."""

    folder: str
    rows: int


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table."""

    number: int
    schema: StructType
    parts: tuple[Part, ...]

    def with_parts(self, parts: Sequence[Part]) -> Version:
        return Version(self.number, self.schema, tuple(parts))


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write Parquet and return the row count from the footers, which also cheaply checks that the files open."""
    rows.write.options(**_PARQUET_WRITER_OPTIONS).partitionBy(*partition_by).parquet(
        path, compression=COMPRESSION
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).count()


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from unions and joins."""
    return (
        spark.range(1)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, records: list[dict[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records, such as a job report."""
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


class TableFolder:
    """Reads and writes the versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, str(root))
        self.root = self._files.qualified(str(root))
        self._own: dict[str, ManagedFolder] = {}

    def child(self, name: str) -> TableFolder:
        """Return a ``TableFolder`` rooted at the given subfolder."""
        return TableFolder(self.spark, f"{self.root}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of all readable tables."""
        candidates = {
            name.removesuffix(".parquet") for name in self._files.names_in(self.root)
        }
        return sorted(name for name in candidates if self.exists(name))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._manifest_path(name, 1)) or self._files.exists(
            f"{self.root}/{name}.parquet"
        )

    def current(self, name: str) -> Version | None:
        """Return the latest committed version, or ``None`` if the table has no commits."""
        version_number = self._latest_number(name)
        return self._version(name, version_number) if version_number else None

    def paths(self, name: str) -> list[str]:
        """Return the table's current data paths, for tools that read the files directly."""
        return self._paths(name, self.current(name))

    def read(
        self, name: str, schema: StructType | None = None, *, missing_ok: bool = False
    ) -> DataFrame:
        """Read a table using ``schema`` if given, or its stored schema otherwise.

        With ``missing_ok`` and a schema, a missing table is returned as empty. All other errors propagate,
        because a merge that treated an unreadable table as empty would erase its history.
        """
        version = self.current(name)
        try:
            paths = self._paths(name, version)
        except MissingTableError:
            if missing_ok and schema:
                return empty_table(self.spark, schema)
            raise
        return self._scan(paths, schema or (version.schema if version else None))

    def read_version(self, name: str, version: Version | None) -> DataFrame:
        """Read a specific table version with exactly the columns that were written."""
        if version is None:
            raise MissingTableError(f"table {name} does not exist in {self.root}")
        return self._scan(self._paths(name, version), version.schema).select(
            version.schema.names
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        skip_empty: bool = False,
        writer: Writer = write_parquet,
    ) -> int:
        """Atomically overwrite the table with ``rows`` and return the number of rows written.

        ``rows`` may be derived from the table itself. With ``skip_empty``, empty input leaves the table unchanged.
        """
        return self._commit(name, rows, (), skip_empty, writer)

    def append(
        self,
        name: str,
        rows: DataFrame,
        *,
        onto: Sequence[Part] | None = None,
        writer: Writer = write_parquet,
    ) -> int:
        """Append ``rows`` to the current parts, or only to those in ``onto``, and return the number of rows written."""
        if onto is None:
            version = self.current(name)
            onto = version.parts if version else ()
        return self._commit(name, rows, tuple(onto), bool(onto), writer)

    def superseded(self, name: str, keep_versions: int = 2) -> list[str]:
        """List data folders unreferenced by the latest versions, for a retention job to delete between runs."""
        retained_versions = range(1, self._latest_number(name) + 1)[-keep_versions:]
        referenced = {
            part.folder
            for number in retained_versions
            for part in self._version(name, number).parts
        }
        folders = self._files.names_in(f"{self.root}/{name}")
        return sorted(
            f"{self.root}/{name}/{f}"
            for f in folders
            if f.startswith("data-") and f not in referenced
        )

    def remove_own_superseded(self, name: str, keep_versions: int) -> None:
        """Delete superseded folders written by this instance. Folders from earlier runs are retained."""
        for path in self.superseded(name, keep_versions):
            if path in self._own:
                self._own.pop(path).remove()

    def _commit(
        self,
        name: str,
        rows: DataFrame,
        retained_parts: tuple[Part, ...],
        skip_empty: bool,
        writer: Writer,
    ) -> int:
        version_number = self._latest_number(name) + 1
        folder = self._files.new_folder(f"{self.root}/{name}", "data")
        try:
            row_count = writer(rows, folder.path)
        except Exception:
            folder.remove()
            raise
        if skip_empty and row_count == 0:
            folder.remove()
            log.info("%s/%s: no rows, table left as it was", self.root, name)
            return 0
        manifest = {
            "schema": rows.schema.jsonValue(),
            "parts": [*retained_parts, Part(folder.name, row_count)],
        }
        self._files.create_text(
            self._manifest_path(name, version_number), json.dumps(manifest)
        )
        self._own[folder.path] = folder
        log.info(
            "%s/%s: wrote %d rows as version %d",
            self.root,
            name,
            row_count,
            version_number,
        )
        return row_count

    def _scan(self, paths: list[str], schema: StructType | None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        # Scan each folder separately because partition discovery does not work across multiple root paths.
        return reduce(lambda a, b: a.unionByName(b), map(reader.parquet, paths))

    def _paths(self, name: str, version: Version | None) -> list[str]:
        if version:
            return [f"{self.root}/{name}/{part.folder}" for part in version.parts]
        unversioned_path = f"{self.root}/{name}.parquet"
        if not self._files.exists(unversioned_path):
            raise MissingTableError(f"table {name} does not exist in {self.root}")
        return [unversioned_path]

    def _manifest_path(self, name: str, version_number: int) -> str:
        return f"{self.root}/{name}/_versions/{version_number:08d}.json"

    def _latest_number(self, name: str) -> int:
        """Find the latest version by exponential search instead of listing. Versions are contiguous from 1."""

        def is_missing(version_number: int) -> bool:
            return not self._files.exists(self._manifest_path(name, version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def _version(self, name: str, version_number: int) -> Version:
        manifest = json.loads(
            self._files.read_text(self._manifest_path(name, version_number))
        )
        parts = tuple(Part(*part) for part in manifest["parts"])
        return Version(version_number, StructType.fromJson(manifest["schema"]), parts)
