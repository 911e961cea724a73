"""Shared helpers for operators that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackpulse.session import add_package_to_worker_path
from trackpulse.sources.scratch import materialize

# Maximum number of documents per output batch, regardless of the input batch size.
_DOCUMENTS_PER_BATCH = 256

# Column that holds multiple texts as a single compressed payload.
PAYLOAD_COLUMN = "parcel"


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``rows`` rows, for operations that greatly expand their input."""
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def map_texts(docs: DataFrame, function: Callable[[str], tuple], ddl: str) -> DataFrame:
    """Apply ``function`` to each text, treating null as empty, and return ``doc_id`` plus the columns in ``ddl``."""
    add_package_to_worker_path(docs.sparkSession)
    ddl = f"doc_id long, {ddl}"
    schema = ddl_to_arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _DOCUMENTS_PER_BATCH):
            results = [function(text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch(
                [batch["doc_id"], *map(list, zip(*results, strict=True))], schema=schema
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        map_partition, ddl
    )


def store_findings(rows: DataFrame, label: str) -> DataFrame:
    """Rebalance and ``materialize`` a result that is far smaller than its input, to avoid one tiny file per task.

    Results that carry texts in ``PAYLOAD_COLUMN`` are not small, so they are written without a shuffle.
    """
    return materialize(
        rows if PAYLOAD_COLUMN in rows.columns else rows.hint("rebalance"), label
    )
