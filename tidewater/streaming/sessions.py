"""Listening sessions per user: bursts of mentions separated by more than a gap.

Two event times at most one gap apart belong to the same session, so all of
a user's events inside one gap-long time bucket form a single interval. The
stream keeps these intervals (first time, last time, count) in Spark's state
store and writes every change of one to its batch's folder. Reading merges a
user's intervals into sessions.

Intervals are kept per day of arrival, and a day's state expires once later
messages have arrived: its intervals stay in the output. A message that comes
arbitrarily late opens an interval of its own day, which still counts, fills a
gap between two sessions or reopens an old one, and a message dated in the
future moves nothing but its own interval. A user's messages
never meet in one task: partial aggregation reduces them to intervals, whose
number is bounded by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.batches import read_latest, start_batches

GAP_SECONDS = 30 * 60
LATENESS_SECONDS = 5 * 24 * 3600
#: How long the state of an arrival day is kept after later messages have arrived.
STATE_KEPT = "5 days"
INTERVAL_KEYS = ["arrival_day", "username", "bucket"]
INTERVAL_SCHEMA = "arrival_day timestamp, username string, bucket bigint, start timestamp, last timestamp, mentions bigint"


def bucket_intervals(events: DataFrame, gap_seconds: int = GAP_SECONDS, *more_keys: F.Column) -> DataFrame:
    """(username, bucket, start, last, mentions) for each user's events inside one gap-long bucket."""
    bucket = F.floor(F.unix_micros("event_time") / F.lit(gap_seconds * 1_000_000))
    return events.groupBy(*more_keys, "username", bucket.alias("bucket")).agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("mentions"))


def merge_intervals(intervals: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions: each user's intervals merged wherever the next start is at most one gap after all before it."""
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    w = Window.partitionBy("username").orderBy("start", "last")
    reach = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNotNull() & (F.col("start") <= reach + gap), 0).otherwise(1)
    numbered = intervals.withColumn("_opens", opens).withColumn(
        "_session", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("username", "_session").agg(
        F.min("start").alias("session_start"), (F.max("last") + gap).alias("session_end"),
        F.sum("mentions").alias("mentions")).drop("_session")


def sessions_of(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of a bounded set of events (username, event_time), as a batch job."""
    return merge_intervals(bucket_intervals(events, gap_seconds), gap_seconds)


def start_sessions(events: DataFrame, out: str, checkpoint: str, gap_seconds: int = GAP_SECONDS,
                   processing_time: str | None = None) -> StreamingQuery:
    """Run the session job over a stream of (username, event_time, timestamp) rows; timestamp is the time of arrival."""
    arrived = bucket_intervals(events.withWatermark("timestamp", STATE_KEPT), gap_seconds, F.window("timestamp", "1 day"))
    intervals = arrived.select(F.col("window.start").alias("arrival_day"), "username", "bucket", "start", "last", "mentions")
    return start_batches(intervals, out, checkpoint, output_mode="update", processing_time=processing_time)


def read_sessions(spark: SparkSession, out: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Current sessions (username, session_start, session_end, mentions), open ones included."""
    return merge_intervals(read_latest(spark, out, INTERVAL_KEYS, INTERVAL_SCHEMA), gap_seconds)


def closed_sessions(sessions: DataFrame, now: object, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Sessions that ended more than the allowed lateness before ``now``, an event time.

    They can be reported as final; should a message come later still, reading
    the sessions again shows it.
    """
    return sessions.where(F.col("session_end") < F.lit(now) - F.expr(f"INTERVAL {lateness_seconds} SECONDS"))
