"""A merge-on-read table whose upsert cost scales with the size of the changes rather than the table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackpulse.operators.merge import MergeRule, merge_changes
from trackpulse.sources.tables import TableFolder, Version, Writer, write_parquet

# Compact the newest parts once this many follow the base, to limit the folders scanned per read.
MAX_APPENDED_PARTS = 16
# Retain superseded files for this many versions so that in-flight reads can finish.
VERSIONS_KEPT = 20


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base part plus appended deltas, which ``merge`` deduplicates by ``keys`` at read time.

    ``merge`` must be commutative, associative and idempotent, such as keeping the first or last row by origin.
    This makes it safe to replay a micro-batch or compact parts at any time.
    """

    folder: TableFolder
    name: str
    keys: tuple[str, ...]
    merge: MergeRule
    writer: Writer = write_parquet

    def create(self, load_initial_rows: Callable[[], DataFrame]) -> None:
        """Write the initial rows if the table has no committed version."""
        if self.folder.current(self.name) is None:
            self.folder.replace(
                self.name, self.merge(load_initial_rows()), writer=self.writer
            )

    def add(self, rows: DataFrame) -> DataFrame:
        """Atomically upsert ``rows`` and return the deduplicated rows that were written."""
        row_count = self.folder.append(self.name, self.merge(rows), writer=self.writer)
        version = self.folder.current(self.name)
        self._compact(version)
        last_part = self.folder.read_version(
            self.name, version.with_parts(version.parts[-1:])
        )
        return last_part if row_count else last_part.limit(0)

    def read(self) -> DataFrame:
        """Read the current rows. Each part is already deduplicated, so only keys in the deltas need merging."""
        version = self.folder.current(self.name)
        if version is None or len(version.parts) == 1:
            return self.folder.read_version(self.name, version)
        base_parts = version.parts[:1]
        delta_parts = version.parts[1:]
        base, changes = (
            self.folder.read_version(self.name, version.with_parts(parts))
            for parts in (base_parts, delta_parts)
        )
        return merge_changes(
            base, changes, sum(part.rows for part in delta_parts), self.keys, self.merge
        )

    def unmerged(self) -> DataFrame:
        """Read both current and superseded rows, so callers can filter by key before merging."""
        return self.folder.read_version(self.name, self.folder.current(self.name))

    def next_revision(self) -> int:
        """Return a monotonically increasing revision number for ordering recomputed rows."""
        version = self.folder.current(self.name)
        return version.number + 1 if version else 1

    def _compact(self, version: Version) -> None:
        """Compact a part once later parts total at least as many rows, so each row is rewritten about log n times."""
        parts = version.parts
        if len(parts) - 1 < MAX_APPENDED_PARTS:
            return
        row_counts = [part.rows for part in parts]
        start = next(
            (
                i
                for i in range(len(parts) - 2)
                if row_counts[i] <= sum(row_counts[i + 1 :])
            ),
            len(parts) - 2,
        )
        rows_to_compact = self.folder.read_version(
            self.name, version.with_parts(parts[start:])
        )
        self.folder.append(
            self.name,
            self.merge(rows_to_compact),
            onto=parts[:start],
            writer=self.writer,
        )
        self.folder.remove_own_superseded(self.name, VERSIONS_KEPT)
