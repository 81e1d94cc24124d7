"""Show stream records as they arrive, key and value decoded to text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources.topics import decoded_records
from tidewater.streaming.batches import show_batch, start_batches

RECORD_SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp"


def tail(records: DataFrame, path: str, checkpoint: str, rows: int = 20, processing_time: str | None = None) -> StreamingQuery:
    """Keep all decoded records under ``path`` and print each batch's first ``rows`` untruncated, with the number left out."""
    return start_batches(decoded_records(records), path, checkpoint, then=lambda batch: show_batch(batch, rows),
                         processing_time=processing_time)
