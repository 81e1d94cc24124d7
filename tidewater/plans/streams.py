"""Stream jobs run end to end over stored message and tweet tables.

Each entry point replays a stored table as a file stream through the same
streaming job that would read the message bus, processes everything
available, and returns the job's result read back from its sink. Sinks and
checkpoints go to a fresh folder under the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.plans.mentions import DECODED_VALUE_SQL, MENTIONS_DEDUPE_SQL, MENTIONS_PARSE_SQL
from tidewater.plans.reference_sql import sql_event_time
from tidewater.schemas import MESSAGE_SCHEMA, TWEET_CSV_SCHEMA
from tidewater.plans.tracks import TRACK_CATALOG_LOAD_SQL, clean_tracks
from tidewater.session import read_input, scratch_path, table_path
from tidewater.sources import catalog
from tidewater.sources.topics import replay_parquet, replay_topic
from tidewater.streaming import charts, landing, state, tail, words
from tidewater.streaming.batches import read_batches, run_to_end


# ---------------------------------------------------------------- runs over stored tables

def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return replay_topic(spark, table_path(tables, "mention_messages"))


def mention_stream_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Land parsed mentions as CSV files and return what the files read back as."""
    run = scratch_path(spark, "mention-landing")
    run_to_end(landing.land_mentions(_messages(spark, tables), f"{run}/landed", f"{run}/checkpoint"))
    return landing.read_landed(spark, f"{run}/landed")


def stream_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the messages through the per-batch word count; counts per batch interval and word."""
    run = scratch_path(spark, "word-count")
    run_to_end(words.start_word_count(_messages(spark, tables), f"{run}/counts", f"{run}/checkpoint",
                                      processing_time=None))
    return words.read_word_counts(spark, f"{run}/counts")


def mention_stream_word_count_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts by the interval in which a running subscription received the live topic's messages."""
    run = scratch_path(spark, "received-words")
    schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("received", T.TimestampType())])
    records = replay_parquet(spark, table_path(tables, "live_messages"), schema)
    run_to_end(words.start_received_word_count(records, f"{run}/counts", f"{run}/checkpoint", processing_time=None))
    return words.read_word_counts(spark, f"{run}/counts")


def live_song_chart(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the messages through the hourly song charts; all published charts."""
    database = catalog.run_database(spark, "charts")
    songs = clean_tracks(read_input(spark, tables, "track_catalog"))
    run_to_end(charts.start_charts(_messages(spark, tables), songs, scratch_path(spark, "song-charts"), database))
    return charts.read_charts(spark, database)


def message_tail(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the messages through the console tail; the decoded records it kept."""
    run = scratch_path(spark, "tail")
    run_to_end(tail.tail(_messages(spark, tables), f"{run}/records", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/records", tail.RECORD_SCHEMA).drop("batch_id")


def stream_track_mention_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the messages through the running per-track counts; the final counts."""
    run = scratch_path(spark, "track-counts")
    run_to_end(state.start_track_counts(_messages(spark, tables), f"{run}/changes", f"{run}/checkpoint"))
    return state.read_track_counts(spark, f"{run}/changes")


def stream_mentions_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the messages through the streaming deduplication; the first arrivals."""
    run = scratch_path(spark, "unique-mentions")
    run_to_end(state.start_unique_mentions(_messages(spark, tables), f"{run}/mentions", f"{run}/checkpoint"))
    return state.read_unique_mentions(spark, f"{run}/mentions")


def stream_hourly_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the messages through the event-time hourly counts; mentions and tracks per hour."""
    run = scratch_path(spark, "hourly-mentions")
    run_to_end(state.start_hourly_mentions(_messages(spark, tables), f"{run}/changes", f"{run}/checkpoint"))
    return state.read_hourly_mentions(spark, f"{run}/changes")


def stream_late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the messages through the arrival-lateness counts; one row per arrival day."""
    run = scratch_path(spark, "late-arrivals")
    run_to_end(state.start_late_arrivals(_messages(spark, tables), f"{run}/changes", f"{run}/checkpoint"))
    return state.read_late_arrivals(spark, f"{run}/changes")


def stream_user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the messages through the session job; the final listening sessions."""
    run = scratch_path(spark, "sessions")
    run_to_end(state.start_user_sessions(_messages(spark, tables), f"{run}/changes", f"{run}/checkpoint"))
    return state.read_user_sessions(spark, f"{run}/changes")


def stream_tweet_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the scraped rows through the streaming snapshot; one row per key."""
    run = scratch_path(spark, "tweet-snapshot")
    rows = replay_parquet(spark, table_path(tables, "tweet_rows"), TWEET_CSV_SCHEMA)
    run_to_end(state.start_tweet_snapshot(rows, f"{run}/snapshot", f"{run}/checkpoint"))
    return state.read_tweet_snapshot(spark, f"{run}/snapshot")


# ---------------------------------------------------------------- reference SQL (DuckDB, over mention_messages)

def _reference_sql():
    timed = (f"SELECT *, {sql_event_time('date')} AS event_time FROM ({MENTIONS_PARSE_SQL})")
    return {
        "landing": f"SELECT nullif(date, '') AS date, nullif(username, '') AS username, nullif(urls, '') AS urls, "
                   f"nullif(id_song, '') AS id_song FROM ({MENTIONS_PARSE_SQL})",
        "dedupe": MENTIONS_DEDUPE_SQL,
        "counts": f"SELECT id_song, count(*) AS mentions FROM ({MENTIONS_PARSE_SQL}) WHERE id_song <> '' "
                  f"GROUP BY id_song",
        "words": rf"""
SELECT time_bucket(INTERVAL 10 SECOND, timestamp AT TIME ZONE 'UTC') AS batch_start, word, count(*) AS count FROM (
  SELECT timestamp, unnest(regexp_split_to_array({DECODED_VALUE_SQL}, '[ \t\n\v\f\r]+')) AS word
  FROM mention_messages WHERE value IS NOT NULL)
WHERE word <> '' GROUP BY 1, 2
""",
        "received": rf"""
SELECT time_bucket(INTERVAL 10 SECOND, received AT TIME ZONE 'UTC') AS batch_start, word, count(*) AS count FROM (
  SELECT received, unnest(regexp_split_to_array({DECODED_VALUE_SQL}, '[ \t\n\v\f\r]+')) AS word
  FROM live_messages WHERE value IS NOT NULL AND received IS NOT NULL)
WHERE word <> '' GROUP BY 1, 2
""",
        "charts": f"""
WITH hours AS (
  SELECT time_bucket(INTERVAL 1 HOUR, timestamp AT TIME ZONE 'UTC') AS hour, id_song AS id, count(*) AS n
  FROM ({MENTIONS_PARSE_SQL}) JOIN mention_messages USING (partition, "offset") GROUP BY 1, 2),
totals AS (SELECT hour + to_hours(CAST(later AS INTEGER)) AS chart_time, id, CAST(sum(n) AS BIGINT) AS mentions
           FROM hours CROSS JOIN range(1, 25) AS r(later) WHERE id IN (SELECT id FROM track_catalog) GROUP BY 1, 2)
SELECT chart_time, CAST(row_number() OVER (PARTITION BY chart_time ORDER BY mentions DESC, id) AS INTEGER) AS position,
       id, name, artists, mentions
FROM totals JOIN ({TRACK_CATALOG_LOAD_SQL}) USING (id) QUALIFY position <= 10
""",
        "tail": f"SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key, {DECODED_VALUE_SQL} AS value, "
                f"topic, partition, \"offset\", timestamp FROM mention_messages",
        "hourly": f"SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, count(*) AS mentions, "
                  f"count(DISTINCT id_song) AS tracks FROM ({timed}) WHERE event_time IS NOT NULL AND id_song <> '' "
                  f"GROUP BY 1",
        "late": f"""
WITH m AS (SELECT timestamp AT TIME ZONE 'UTC' AS arrived, {sql_event_time(f"string_split({DECODED_VALUE_SQL}, '|')[1]")}
                  AS event_time FROM mention_messages)
SELECT CAST(arrived AS DATE) AS day, count(*) AS messages, count(event_time) AS timed,
       count(*) FILTER (WHERE arrived - event_time > INTERVAL 1 HOUR) AS late,
       CAST(max(floor((epoch_us(arrived) - epoch_us(event_time)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM m GROUP BY 1
""",
        "sessions": f"""
WITH k AS (SELECT username, event_time AS e FROM ({timed}) WHERE username IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN e - lag(e) OVER (PARTITION BY username ORDER BY e) <= INTERVAL 30 MINUTE
                     THEN 0 ELSE 1 END AS brk FROM k),
s AS (SELECT *, sum(brk) OVER (PARTITION BY username ORDER BY e, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT username, min(e) AS session_start, max(e) + INTERVAL 30 MINUTE AS session_end, count(*) AS mentions
FROM s GROUP BY username, sid
""",
    }


_SQL = _reference_sql()
MENTION_STREAM_LANDING_SQL = _SQL["landing"]
STREAM_MENTIONS_DEDUPE_SQL = _SQL["dedupe"]
STREAM_TRACK_MENTION_COUNTS_SQL = _SQL["counts"]
STREAM_WORD_COUNT_SQL = _SQL["words"]
MENTION_STREAM_WORD_COUNT_LATEST_SQL = _SQL["received"]
LIVE_SONG_CHART_SQL = _SQL["charts"]
MESSAGE_TAIL_SQL = _SQL["tail"]
STREAM_HOURLY_MENTIONS_SQL = _SQL["hourly"]
STREAM_LATE_ARRIVALS_SQL = _SQL["late"]
STREAM_USER_SESSIONS_SQL = _SQL["sessions"]
