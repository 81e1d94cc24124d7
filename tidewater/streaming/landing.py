"""Land parsed mentions from a message stream as headerless CSV files.

The file sink records every committed file in its own log under the
checkpoint, so a restarted query continues after the last committed batch:
no message is lost and none is landed twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import decode_payload
from tidewater.plans.mentions import mention_fields
from tidewater.schemas import MENTION_SCHEMA
from tidewater.sources import catalog, files

MENTION_DDL = "date string, username string, urls string, id_song string"


def parse_stream(records: DataFrame, *keep: str) -> DataFrame:
    """Parsed mentions (date, username, urls, id_song) of a record stream, after the columns to keep; none dropped."""
    return records.select(*keep, *mention_fields(decode_payload("value")))


def land_mentions(records: DataFrame, sink: str, checkpoint: str, *, processing_time: str | None = None) -> StreamingQuery:
    """Append parsed mentions to headerless CSV files under ``sink``, checkpointed.

    Without ``processing_time`` the query lands what is available now and stops.
    """
    writer = (parse_stream(records).writeStream.outputMode("append").format("csv")
              .option("header", False).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(sink)


def read_landed(spark: SparkSession, sink: str) -> DataFrame:
    """Landed mentions read back (no header; quoted line breaks kept inside fields).

    Reading the sink folder through Spark uses the sink's log, so files of an
    unfinished batch are never seen.
    """
    return files.read_csv(spark, sink, MENTION_SCHEMA, header=False, multiline=True)


def declare_landing_table(spark: SparkSession, name: str, sink: str) -> None:
    """Declare a typed table over the landing folder (no header line), idempotently."""
    catalog.create_delimited_table(spark, name, MENTION_DDL, sink, header=False, multiline=True)


def stop_after_batches(query: StreamingQuery, batches: int = 1, timeout_s: float = 300.0) -> int:
    """Stop a running query between triggers once at least ``batches`` micro-batches have committed.

    Returns the number of committed batches seen when it stopped.
    """
    deadline = time.monotonic() + timeout_s
    done = 0
    while time.monotonic() < deadline:
        done = sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)
        # Stop between triggers, so no micro-batch is interrupted half-written.
        idle = not query.status.get("isTriggerActive", False)
        if (done >= batches and idle) or not query.isActive:
            break
        time.sleep(0.05)
    query.stop()
    return done
