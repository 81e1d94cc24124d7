"""Song mentions on the message bus: parsing, deduplication and mention reports.

A message value is UTF-8 text ``date|b'user'|url``. Parsing is one
stateless projection, identical for batch and stream, and never drops a
message: missing fields are null and a URL without a track id gives ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_event_time, utc_day
from tidewater.functions.text import decode_payload, extract_track_id, is_valid_payload, split_field, unwrap_bytes_literal
from tidewater.operators.grouping import word_count as count_words
from tidewater.session import read_input
from tidewater.plans.reference_sql import sql_event_time
from tidewater.sources import catalog

MENTION_COLUMNS = ["date", "username", "urls", "id_song"]
DEDUPE_KEYS = ["date", "username", "urls"]
# Table holding the deduplicated mentions, separate from the landing files.
MENTIONS_TABLE = "tweetspotify"


def mention_fields(value: F.Column) -> list[F.Column]:
    """date, username, urls and id_song parsed from a decoded message value."""
    urls = split_field(value, 2)
    return [
        split_field(value, 0).alias("date"),
        unwrap_bytes_literal(split_field(value, 1)).alias("username"),
        urls.alias("urls"),
        extract_track_id(urls).alias("id_song"),
    ]


def parse_mentions(messages: DataFrame, keep_position: bool = True) -> DataFrame:
    """Parse every message; partition and offset identify it when ``keep_position``."""
    value = decode_payload("value")
    position = ["partition", "offset"] if keep_position else []
    return messages.select(*position, *mention_fields(value))


def dedupe_mentions(mentions: DataFrame) -> DataFrame:
    """One mention per (date, username, urls), nulls equal.

    The track id is a function of the URL, so it is derived again after a
    plain distinct on the three key columns: a hash aggregation that shuffles
    only the keys, and whose result is fixed whatever copy arrives first.
    """
    unique = mentions.select(*DEDUPE_KEYS).distinct()
    return unique.select(*DEDUPE_KEYS, extract_track_id("urls").alias("id_song"))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot yield a dated track mention, with the first reason that applies."""
    value = decode_payload("value")
    fields = F.split(value, r"\|")
    parsed = F.struct(*mention_fields(value))
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), "null_value")
              .when(~is_valid_payload("value"), "bad_encoding")
              .when(F.size(fields) < 3, "missing_field")
              .when(parse_event_time(parsed["date"]).isNull(), "bad_date")
              .when(parsed["id_song"] == "", "no_track"))
    flagged = messages.select("partition", "offset", value.alias("value"), reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def unknown_tracks(mentions: DataFrame, tracks: DataFrame) -> DataFrame:
    """Mentioned track ids missing from the catalogue, with mentions and distinct users.

    Mentions are first reduced to one row per track, so however popular a
    track is, it adds a single row to the anti-join.
    """
    named = mentions.where(F.col("id_song").isNotNull() & (F.col("id_song") != ""))
    per_track = named.groupBy("id_song").agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("username").alias("users"))
    return per_track.join(tracks.select(F.col("id").alias("id_song")), "id_song", "left_anti")


def user_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions, distinct tracks and first and last date text per user."""
    track = F.when(F.col("id_song") != "", F.col("id_song"))
    return mentions.groupBy("username").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct(track).alias("tracks"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def daily_per_track(mentions: DataFrame) -> DataFrame:
    """Mentions per track and day of a valid event time."""
    dated = mentions.select("id_song", utc_day(parse_event_time("date")).alias("day"))
    kept = dated.where(F.col("day").isNotNull() & F.col("id_song").isNotNull() & (F.col("id_song") != ""))
    return kept.groupBy("id_song", "day").agg(F.count(F.lit(1)).alias("mentions"))


def message_words(messages: DataFrame) -> DataFrame:
    """Word frequencies over all decoded message values."""
    return count_words(messages.select(decode_payload("value").alias("text")), "text")


def lag_quantiles(messages: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Per arrival day: timed messages and estimated median and 99th percentile lag (seconds)."""
    event = parse_event_time(split_field(decode_payload("value"), 0))
    lag = (F.unix_micros("timestamp") - F.unix_micros(event)) / F.lit(1e6)
    timed = messages.select(utc_day("timestamp").alias("day"), lag.alias("lag")).where(F.col("lag").isNotNull())
    agg = timed.groupBy("day").agg(F.count(F.lit(1)).alias("timed"),
                                   F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("_q"))
    return agg.select("day", "timed", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def top_tracks(messages: DataFrame, k: int = 100) -> DataFrame:
    """The k most mentioned tracks over all messages, repeats included.

    Counting is a partial-then-final aggregation and the top k is taken with a
    bounded heap per partition, so memory stays bounded by the number of
    tracks per task and k.
    """
    ids = parse_mentions(messages, keep_position=False).where(F.col("id_song") != "")
    counts = ids.groupBy("id_song").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.orderBy(F.col("mentions").desc(), F.col("id_song")).limit(k)


def dedupe_job(spark: SparkSession, landed: DataFrame, database: str) -> DataFrame:
    """Write deduplicated mentions to their own table, replacing it through a staging copy."""
    catalog.ensure_database(spark, database)
    name = f"{database}.{MENTIONS_TABLE}"
    catalog.replace_table(spark, dedupe_mentions(landed), name)
    return spark.table(name)


def rewrite_job(spark: SparkSession, landed: DataFrame, database: str) -> DataFrame:
    """Store landed mentions as a table, then replace that table by its deduplicated self.

    The replacement goes through a staging copy and keeps the old table as a
    backup until the swap has finished.
    """
    catalog.ensure_database(spark, database)
    name = f"{database}.{MENTIONS_TABLE}"
    catalog.write_table(landed.select(*MENTION_COLUMNS), name)
    catalog.rewrite_table(spark, name, dedupe_mentions)
    return spark.table(name)


# ---------------------------------------------------------------- entry points taking (spark, tables)

def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, "mention_messages")


def _mentions(spark: SparkSession, tables: str) -> DataFrame:
    return dedupe_mentions(parse_mentions(_messages(spark, tables)))


def mentions_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored message parsed into date, user, URL and track id, with its position."""
    return parse_mentions(_messages(spark, tables))


def mentions_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated mentions written to their own table (replaced through a staging copy)."""
    database = catalog.run_database(spark, "mentions")
    return dedupe_job(spark, parse_mentions(_messages(spark, tables)), database)


def mentions_rewrite(spark: SparkSession, tables: str) -> DataFrame:
    """Stored mentions rewritten in place as their deduplicated selves."""
    database = catalog.run_database(spark, "mentions")
    return rewrite_job(spark, parse_mentions(_messages(spark, tables)), database)


def mentions_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined messages, written beside the landed mentions of a run database."""
    database = catalog.run_database(spark, "mentions")
    catalog.write_table(bad_messages(_messages(spark, tables)), f"{database}.mentions_quarantine")
    return spark.table(f"{database}.mentions_quarantine")


def mentions_unknown_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Mentioned track ids missing from the catalogue."""
    return unknown_tracks(_mentions(spark, tables), read_input(spark, tables, "track_catalog"))


def mentions_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated mentions, distinct tracks and date span per user."""
    return user_mentions(_mentions(spark, tables))


def mentions_daily_per_track(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated mentions per track and day."""
    return daily_per_track(_mentions(spark, tables))


def message_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies over all stored message values."""
    return message_words(_messages(spark, tables))


def mention_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median and 99th percentile delivery lag per arrival day."""
    return lag_quantiles(_messages(spark, tables))


def approx_top_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 most mentioned tracks."""
    return top_tracks(_messages(spark, tables))


# ---------------------------------------------------------------- reference SQL (DuckDB, over mention_messages)

# Message values decoded as UTF-8 in DuckDB: bytes F5..FF can never occur in UTF-8 and become U+FFFD.
DECODED_VALUE_SQL = ("decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), "
                     "lambda b: CASE WHEN b >= 'F5' THEN 'EFBFBD' ELSE b END), '')))")
INVALID_VALUE_SQL = "len(list_filter(regexp_extract_all(hex(value), '..'), lambda b: b >= 'F5')) > 0"

MENTIONS_PARSE_SQL = rf"""
WITH d AS (SELECT partition, "offset", timestamp, {DECODED_VALUE_SQL} AS value FROM mention_messages),
f AS (SELECT *, string_split(value, '|') AS parts FROM d)
SELECT partition, "offset", parts[1] AS date,
       replace(regexp_replace(parts[2], '^b''(.*)''$', '\1', 's'), '''', '') AS username,
       parts[3] AS urls, regexp_extract(parts[3], '/track/([a-zA-Z0-9]+)', 1) AS id_song
FROM f
"""

MENTIONS_DEDUPE_SQL = f"SELECT DISTINCT date, username, urls, id_song FROM ({MENTIONS_PARSE_SQL})"

MENTIONS_UNKNOWN_TRACKS_SQL = f"""
SELECT id_song, count(*) AS mentions, count(DISTINCT username) AS users FROM ({MENTIONS_DEDUPE_SQL}) m
WHERE id_song <> '' AND NOT EXISTS (SELECT 1 FROM track_catalog t WHERE t.id = m.id_song) GROUP BY id_song
"""

MENTIONS_PER_USER_SQL = f"""
SELECT username, count(*) AS mentions, count(DISTINCT CASE WHEN id_song <> '' THEN id_song END) AS tracks,
       min(date) AS first_date, max(date) AS last_date
FROM ({MENTIONS_DEDUPE_SQL}) GROUP BY username
"""

MENTIONS_DAILY_PER_TRACK_SQL = f"""
SELECT id_song, day, count(*) AS mentions FROM (
  SELECT id_song, CAST({sql_event_time("date")} AS DATE) AS day FROM ({MENTIONS_DEDUPE_SQL}))
WHERE day IS NOT NULL AND id_song <> '' GROUP BY 1, 2
"""

MESSAGE_WORD_COUNT_SQL = rf"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array({DECODED_VALUE_SQL}, '[ \t\n\v\f\r]+')) AS word
  FROM mention_messages WHERE value IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

MENTIONS_BAD_MESSAGES_SQL = rf"""
WITH d AS (SELECT partition, "offset", value AS raw, {DECODED_VALUE_SQL} AS value, {INVALID_VALUE_SQL} AS invalid
           FROM mention_messages),
f AS (SELECT *, string_split(value, '|') AS parts FROM d),
r AS (SELECT partition, "offset", value,
             CASE WHEN raw IS NULL OR octet_length(raw) = 0 THEN 'null_value'
                  WHEN invalid THEN 'bad_encoding'
                  WHEN len(parts) < 3 THEN 'missing_field'
                  WHEN {sql_event_time("parts[1]")} IS NULL THEN 'bad_date'
                  WHEN regexp_extract(parts[3], '/track/([a-zA-Z0-9]+)', 1) = '' THEN 'no_track' END AS reason
      FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
"""
