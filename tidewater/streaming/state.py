"""Stateful stream jobs over mention messages and scraped tweets.

Aggregations run in update mode and write each micro-batch's changed keys
to one folder per batch id; the current result is the newest row per key. Deduplicating streams keep the keys they have seen in the
checkpointed state store and append only first arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.parsing import parse_event_time, utc_day, utc_hour
from tidewater.functions.text import decode_payload, split_field
from tidewater.plans.mentions import DEDUPE_KEYS, MENTION_COLUMNS, mention_fields
from tidewater.plans.tweets import CLEAN_COLUMNS, SNAPSHOT_KEYS, clean_tweets
from tidewater.streaming.batches import read_batches, read_latest, start_batches
from tidewater.streaming import sessions
from tidewater.streaming.landing import parse_stream

# Messages may arrive out of order by up to this much and still count.
LATENESS = "5 days"
HOURLY_KEYS = ["arrival_day", "window_start", "id_song"]


def _named(mentions: DataFrame) -> F.Column:
    return F.col("id_song").isNotNull() & (F.col("id_song") != "")


# ---------------------------------------------------------------- running counts per track

def track_counts(records: DataFrame) -> DataFrame:
    """Streaming count of messages per named track, repeats included."""
    mentions = parse_stream(records)
    return mentions.where(_named(mentions)).groupBy("id_song").agg(F.count(F.lit(1)).alias("mentions"))


def start_track_counts(records: DataFrame, path: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the running per-track counts, writing changed counts each batch."""
    return start_batches(track_counts(records), path, checkpoint, output_mode="update",
                         processing_time=processing_time)


def read_track_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current counts per track."""
    return read_latest(spark, path, ["id_song"], "id_song string, mentions bigint")


# ---------------------------------------------------------------- deduplicated mentions

def unique_mentions(records: DataFrame) -> DataFrame:
    """First arrival of each (date, username, urls); later copies are never emitted."""
    return parse_stream(records).dropDuplicates(DEDUPE_KEYS)


def start_unique_mentions(records: DataFrame, path: str, checkpoint: str,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming deduplication, appending first arrivals."""
    return start_batches(unique_mentions(records), path, checkpoint, processing_time=processing_time)


def read_unique_mentions(spark: SparkSession, path: str) -> DataFrame:
    """All first arrivals written so far."""
    return read_batches(spark, path, "date string, username string, urls string, id_song string").select(
        *MENTION_COLUMNS)


# ---------------------------------------------------------------- hourly mentions by event time

def hourly_track_counts(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Mentions per arrival day, event-time hour and track.

    The watermark follows the arrival time that the message bus sets, so
    neither a message about a long-past hour nor one dated in the future can
    make others count as late. The state of an arrival day is dropped
    ``lateness`` after it ends; its counts stay in the output.
    """
    arrived = records.select("timestamp", *mention_fields(decode_payload("value")))
    timed = arrived.withColumn("event_time", parse_event_time("date"))
    kept = timed.where(F.col("event_time").isNotNull() & _named(timed))
    counts = (kept.withWatermark("timestamp", lateness)
              .groupBy(F.window("timestamp", "1 day"), utc_hour("event_time").alias("window_start"), "id_song")
              .agg(F.count(F.lit(1)).alias("mentions")))
    return counts.select(F.col("window.start").alias("arrival_day"), "window_start", "id_song", "mentions")


def start_hourly_mentions(records: DataFrame, path: str, checkpoint: str, lateness: str = LATENESS,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start the event-time hourly counts, writing changed counts each batch."""
    return start_batches(hourly_track_counts(records, lateness), path, checkpoint, output_mode="update",
                         processing_time=processing_time)


def read_hourly_mentions(spark: SparkSession, path: str) -> DataFrame:
    """Per hour: messages and distinct tracks, summed over the days on which the messages arrived."""
    current = read_latest(spark, path, HOURLY_KEYS,
                          "arrival_day timestamp, window_start timestamp, id_song string, mentions bigint")
    per_track = current.groupBy("window_start", "id_song").agg(F.sum("mentions").alias("mentions"))
    return per_track.groupBy("window_start").agg(F.sum("mentions").alias("mentions"), F.count(F.lit(1)).alias("tracks"))


# ---------------------------------------------------------------- late arrivals per arrival day

def arrival_lateness(records: DataFrame) -> DataFrame:
    """Per arrival day: messages, timed messages, those over an hour late, and the largest lag."""
    event = parse_event_time(split_field(decode_payload("value"), 0))
    timed = records.select("timestamp", event.alias("event_time"))
    lag = F.unix_micros("timestamp") - F.unix_micros("event_time")
    return timed.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("event_time").alias("timed"),
        F.count(F.when(lag > 3600 * 1_000_000, F.lit(1))).alias("late"),
        F.max(F.floor(lag / F.lit(1_000_000))).alias("max_lag_seconds"),
    )


def start_late_arrivals(records: DataFrame, path: str, checkpoint: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the arrival-lateness counts, writing changed days each batch."""
    return start_batches(arrival_lateness(records), path, checkpoint, output_mode="update",
                         processing_time=processing_time)


def read_late_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Current lateness counts per arrival day."""
    return read_latest(spark, path, ["day"],
                       "day date, messages bigint, timed bigint, late bigint, max_lag_seconds bigint")


# ---------------------------------------------------------------- listening sessions

def session_events(records: DataFrame) -> DataFrame:
    """(username, event_time, timestamp) of messages with a valid event time and a user name; timestamp is the arrival."""
    timed = parse_stream(records, "timestamp").withColumn("event_time", parse_event_time("date"))
    return timed.where(F.col("event_time").isNotNull() & F.col("username").isNotNull()).select(
        "username", "event_time", "timestamp")


def start_user_sessions(records: DataFrame, path: str, checkpoint: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Sessions with a 30-minute gap, kept up to date as messages stream in (see ``sessions``)."""
    return sessions.start_sessions(session_events(records), path, checkpoint, processing_time=processing_time)


def read_user_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Current listening sessions."""
    return sessions.read_sessions(spark, path)


# ---------------------------------------------------------------- tweet snapshot

def tweet_snapshot_stream(rows: DataFrame) -> DataFrame:
    """Cleaned scraped tweets, one per (date, username, language); no key emitted twice."""
    return clean_tweets(rows).dropDuplicates(SNAPSHOT_KEYS)


def start_tweet_snapshot(rows: DataFrame, path: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming tweet snapshot, appending new keys."""
    return start_batches(tweet_snapshot_stream(rows), path, checkpoint, processing_time=processing_time)


def read_tweet_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """All snapshot rows written so far."""
    return read_batches(spark, path, ", ".join(f"{c} string" for c in CLEAN_COLUMNS)).select(*CLEAN_COLUMNS)
