"""Shared streaming logic: reading landing files, checkpointing and backfilling from an archive."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from hashlib import sha256
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trackpulse.sources.filesystem import FileSystem
from trackpulse.sources.responses import read_responses, stream_responses
from trackpulse.sources.schemas import RESPONSES_SCHEMA
from trackpulse.sources.tables import TableFolder


class ResponseStream(ABC):
    """Base stream that bootstraps from ``stored`` and writes its tables and checkpoint to ``output/<name>``."""

    name: ClassVar[str]
    platform: ClassVar[str]

    def __init__(self, stored: TableFolder, output: TableFolder) -> None:
        self.spark = output.spark
        self.stored = stored
        self.state = output.child(self.name)

    @abstractmethod
    def prepare(self) -> None:
        """Initialize the stream's tables from the stored tables if they do not already exist."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def sink(self, responses: DataFrame) -> DataStreamWriter:
        return responses.writeStream.foreachBatch(lambda batch, _: self.apply(batch))

    def start(
        self,
        landing_path: str,
        files_per_batch: int = 1000,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        With a ``trigger_interval`` such as ``"1 minute"``, poll for new files. Otherwise stop once caught up.
        """
        self.prepare()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.sink(stream_responses(self.spark, landing_path, files_per_batch))
            .option("checkpointLocation", f"{self.state.root}/_progress")
            .trigger(**trigger)
            .start()
        )

    def backfill(self, archive: TableFolder, batches: int = 3) -> None:
        """Replay archived responses in roughly ``batches`` micro-batches, skipping files already processed."""
        landing_path = self.landing_folder(archive, batches)
        file_count = len(
            self.spark.read.schema(RESPONSES_SCHEMA).parquet(landing_path).inputFiles()
        )
        self.start(
            landing_path, max(math.ceil(file_count / batches), 1)
        ).awaitTermination()

    def landing_folder(self, landing: TableFolder, num_files: int = 3) -> str:
        """Return a landing table's streaming source path, which is stable across runs so the query can resume.

        An unversioned folder is read in place. A single file, or a versioned table (whose paths change), is
        copied to the stream's staging folder as roughly ``num_files`` files, once per table snapshot.
        """
        table_name = f"{self.platform}_responses"
        paths = landing.paths(table_name)
        landing_fs = FileSystem(self.spark, landing.root)
        if landing.current(table_name) is None and landing_fs.is_folder(paths[0]):
            return paths[0]
        state_fs = FileSystem(self.spark, self.state.root)
        staging_path = f"{self.state.root}/landed"
        fingerprint = sha256(
            repr([(path, landing_fs.stamp(path)) for path in paths]).encode()
        ).hexdigest()
        # A copy interrupted before its marker file is written is retried. Duplicate responses are harmless.
        if not state_fs.exists(marker_path := f"{staging_path}/_copied-{fingerprint}"):
            responses = read_responses(landing, self.platform)
            rows_per_file = math.ceil(responses.count() / num_files)
            responses.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_path, mode="append"
            )
            state_fs.create_text(marker_path, "\n".join(paths))
        return staging_path
