"""Word counts per stream batch; counts never carry over from one batch to the next.

A batch stands for the messages of one 10-second interval (aligned to the
epoch). Replays of stored messages take the time at which the message bus
got them; a running subscription takes the time at which it received them.
Each micro-batch counts its words per interval and writes them under its own
batch id, so a retried micro-batch replaces its output. No state is kept
between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import decode_payload, tokenize
from tidewater.streaming.batches import read_batches, show_batch, start_batches

BATCH_INTERVAL = "10 seconds"


def batch_word_counts(records: DataFrame, interval: str = BATCH_INTERVAL, time: str = "timestamp") -> DataFrame:
    """Words of one micro-batch counted per interval of ``time`` (batch_start, word, count)."""
    text = records.select(F.window(time, interval).start.alias("batch_start"),
                          decode_payload("value").alias("text")).where(F.col("text").isNotNull())
    words = text.select("batch_start", F.explode(tokenize("text")).alias("word"))
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def start_word_count(records: DataFrame, path: str, checkpoint: str, *,
                     processing_time: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Count words of each micro-batch; trigger every ``processing_time`` (None: what is available now)."""
    return start_batches(records, path, checkpoint, transform=batch_word_counts, processing_time=processing_time)


def stamp_received(records: DataFrame, interval: str = BATCH_INTERVAL) -> DataFrame:
    """A running subscription's records with the interval in which they were received.

    Triggers fire at the end of an interval and take what came during it, so
    the interval is the one before the micro-batch's own time.
    """
    return records.withColumn("received", F.current_timestamp() - F.expr(f"INTERVAL {interval}"))


def start_received_word_count(records: DataFrame, path: str, checkpoint: str, *,
                              processing_time: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Count words by the interval in which records were ``received``, and print each micro-batch's counts.

    Records without that time were stored before the subscription began and never count.
    """
    return start_batches(records.where(F.col("received").isNotNull()), path, checkpoint, then=show_batch, processing_time=processing_time,
                         transform=lambda batch: batch_word_counts(batch, time="received").orderBy(F.desc("count"), "word"))


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts per batch interval and word over all written micro-batches."""
    batches = read_batches(spark, path, "batch_start timestamp, word string, count long")
    return batches.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))
