"""Tweets: batch cleaning, history and snapshot, language reports and tweet-object reports.

Scraped rows (flat text columns) are cleaned, appended to a history table
and deduplicated into a snapshot with one row per (date, user, language).
Tweet objects (nested JSON as the search API returns them) feed the search
export and the hashtag, user and language reports; rows repeating an id
are copies and count once.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import EVENT_TIME_FORMAT, parse_digits, parse_utc, utc_day, utc_text
from tidewater.functions.text import (
    clean_tweet_text, extract_hashtags, flatten_list_literal, flatten_newlines, list_literal, pluck,
    unwrap_bytes_literal,
)
from tidewater.operators.grouping import ascending, dedupe, descending, explode_pairs, rank_within, top_groups
from tidewater.operators.grouping import word_count as count_words
from tidewater.session import checkpointed, read_input, scratch_path
from tidewater.sources import catalog, files

SNAPSHOT_KEYS = ["date", "username", "language"]
SNAPSHOT_ORDER = ["tweet", "all_hashtags", "followers"]
CLEAN_COLUMNS = ["date", "tweet", "username", "all_hashtags", "followers", "language"]
# Language parameters of the three published reports.
COUNTED_LANGUAGE = "in"
PEAK_LANGUAGE = "en"
# Tables the batch job publishes: history, snapshot, then the three language reports
# (tweets in the counted language, most frequent language, busiest day of the peak language).
HISTORY_TABLE = "data_covid19"
SNAPSHOT_TABLE = "databersih_covid19"
LANGUAGE_COUNT_TABLE = "total_tweet_id"
TOP_LANGUAGE_TABLE = "highest_lang_tweet"
PEAK_DAY_TABLE = "time_highest_tweet_us"


# ---------------------------------------------------------------- scraped rows

def clean_tweets(rows: DataFrame) -> DataFrame:
    """Clean a scraped batch: text symbols stripped, user names unwrapped, hashtag lists flattened.

    No row is dropped or merged; ``languange`` (the scraper's spelling) becomes ``language``.
    """
    return rows.select(
        "date",
        clean_tweet_text("tweet").alias("tweet"),
        unwrap_bytes_literal("username").alias("username"),
        flatten_list_literal("all_hashtags").alias("all_hashtags"),
        "followers",
        F.col("languange").alias("language"),
    )


def tweet_snapshot(history: DataFrame) -> DataFrame:
    """One row per (date, username, language), nulls equal; the smallest by text, hashtags, followers."""
    return dedupe(history, SNAPSHOT_KEYS, ascending(*SNAPSHOT_ORDER)).select(*CLEAN_COLUMNS)


def tweet_day(c: str = "date") -> F.Column:
    """Calendar day of a ``yyyy-MM-dd HH:mm:ss`` text; null when it does not parse."""
    return utc_day(parse_utc(c, EVENT_TIME_FORMAT))


def language_count(snapshot: DataFrame, language: str = COUNTED_LANGUAGE) -> DataFrame:
    """Tweets (not people) in one language; no row when there are none."""
    return snapshot.where(F.col("language") == language).groupBy("language").agg(
        F.count(F.lit(1)).alias("total"))


def top_language(snapshot: DataFrame) -> DataFrame:
    """The language with the most tweets; ties to the smaller code, null last."""
    return top_groups(snapshot, ["language"], F.count(F.lit(1)), "total")


def peak_language_day(snapshot: DataFrame, language: str = PEAK_LANGUAGE) -> DataFrame:
    """The busiest day for one language; ties to the earliest day, null last."""
    rows = snapshot.where(F.col("language") == language).withColumn("day", tweet_day())
    top = top_groups(rows, ["day"], F.count(F.lit(1)), "total")
    return top.select("day", F.lit(language).alias("language"), "total")


def daily_language_counts(snapshot: DataFrame) -> DataFrame:
    """Snapshot tweets per day and language."""
    return snapshot.groupBy(tweet_day().alias("day"), "language").agg(F.count(F.lit(1)).alias("total"))


def hashtag_counts(snapshot: DataFrame) -> DataFrame:
    """Snapshot tweets carrying each hashtag (case ignored), from the flattened list text."""
    tags = F.transform(F.split("all_hashtags", ","), lambda t: F.lower(F.trim(t)))
    distinct = F.array_distinct(F.filter(tags, lambda t: t != ""))
    exploded = snapshot.select(F.explode(distinct).alias("hashtag"))
    return exploded.groupBy("hashtag").agg(F.count(F.lit(1)).alias("tweets"))


def top_users(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The k most active user names per language."""
    counts = snapshot.groupBy("language", "username").agg(F.count(F.lit(1)).alias("tweets"))
    ranked = rank_within(counts, ["language"], descending("tweets") + ascending("username"), k)
    return ranked.select("language", F.col("rank").cast("int"), "username", "tweets")


def followers_by_language(snapshot: DataFrame) -> DataFrame:
    """Tweets, distinct users and follower counts (digits only) per language."""
    followers = parse_digits("followers")
    return snapshot.groupBy("language").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_distinct("username").alias("users"),
        F.avg(followers).alias("avg_followers"),
        F.max(followers).alias("max_followers"),
    )


def approx_users_per_language(clean: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct non-null user names per language (HyperLogLog).

    Each language keeps a sketch of bounded size that merges map-side, so the cost
    does not grow with the number of users.
    """
    return clean.groupBy("language").agg(F.hll_sketch_estimate(F.hll_sketch_agg("username", F.lit(log2_buckets))).alias("users"))


def publish_reports(snapshot: DataFrame, database: str) -> None:
    """Publish the three language reports of a snapshot, replacing earlier ones."""
    catalog.write_table(language_count(snapshot), f"{database}.{LANGUAGE_COUNT_TABLE}")
    catalog.write_table(top_language(snapshot), f"{database}.{TOP_LANGUAGE_TABLE}")
    catalog.write_table(peak_language_day(snapshot), f"{database}.{PEAK_DAY_TABLE}")


def batch_job(spark: SparkSession, batch: DataFrame, database: str) -> DataFrame:
    """Clean a batch, append it to the history, rebuild the snapshot and publish three reports.

    The snapshot is always rebuilt from the whole history, so a batch that is
    appended twice (a retried run) doubles the history but leaves the
    snapshot unchanged.
    """
    catalog.ensure_database(spark, database)
    history, snapshot = f"{database}.{HISTORY_TABLE}", f"{database}.{SNAPSHOT_TABLE}"
    catalog.append_table(clean_tweets(batch), history)
    catalog.write_table(tweet_snapshot(spark.table(history)), snapshot)
    current = spark.table(snapshot)
    publish_reports(current, database)
    return current


# Partition of the tweets whose date doesn't start with a month. A partition can't be named by an empty text.
UNDATED = "undated"


def _with_month(df: DataFrame) -> DataFrame:
    dated = F.col("date").rlike("^[0-9]{4}-(0[1-9]|1[0-2])")
    return df.withColumn("month", F.when(dated, F.substring("date", 1, 7)).otherwise(UNDATED))


def merge_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge a cleaned batch into a keyed snapshot table in place.

    The key holds the tweet's date, so the table is partitioned by its month;
    null, empty and malformed dates share one partition. Only the months the
    batch touches are read, merged (the smaller row per key wins) and
    overwritten, through a staging table; other months are not rewritten.
    Merging the same batch again leaves the table unchanged.
    """
    incoming = _with_month(batch.select(*CLEAN_COLUMNS))
    if not catalog.table_exists(spark, table):
        spark.sql(f"CREATE TABLE {table} (date string, tweet string, username string, all_hashtags string, "
                  f"followers string, language string, month string) USING parquet PARTITIONED BY (month)")
    # The distinct months of one batch: a handful of strings, used to prune the table scan.
    touched = [r[0] for r in incoming.select("month").distinct().collect()]
    existing = spark.table(table).where(F.col("month").isin(touched))
    merged = dedupe(existing.unionByName(incoming), SNAPSHOT_KEYS, ascending(*SNAPSHOT_ORDER))
    staging = f"{table}__staging_{uuid.uuid4().hex[:10]}"
    catalog.write_table(merged.select(*CLEAN_COLUMNS, "month"), staging)
    with catalog.session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        spark.table(staging).select(*CLEAN_COLUMNS, "month").write.insertInto(table, overwrite=True)
    spark.sql(f"DROP TABLE {staging}")


def snapshot_upsert(spark: SparkSession, rows: DataFrame, database: str) -> DataFrame:
    """Merge monthly batches of scraped rows, in month order (undated last), into the keyed snapshot.

    The rows are read and cleaned once, into files by month; every merge then
    reads its own month only.
    """
    catalog.ensure_database(spark, database)
    table = f"{database}.tweet_snapshot"
    path = scratch_path(spark, "tweet-months")
    _with_month(clean_tweets(rows).select(*CLEAN_COLUMNS)).write.partitionBy("month").parquet(path)
    batches = spark.read.schema(", ".join(f"{c} string" for c in [*CLEAN_COLUMNS, "month"])).parquet(path)
    for month in sorted(r[0] for r in batches.select("month").distinct().collect()):
        merge_batch(spark, batches.where(F.col("month") == month), table)
    if not catalog.table_exists(spark, table):
        merge_batch(spark, batches, table)
    return spark.table(table).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- tweet objects

def unique_tweets(objects: DataFrame) -> DataFrame:
    """One row per tweet id (rows sharing an id are copies)."""
    return objects.dropDuplicates(["id"])


def flatten_tweets(objects: DataFrame, *keep: str) -> DataFrame:
    """Nested tweet objects as the scraper's flat columns, after the columns to keep."""
    return objects.select(
        *keep,
        "id",
        utc_text("created_at", EVENT_TIME_FORMAT).alias("date"),
        flatten_newlines("full_text").alias("tweet"),
        F.col("user.screen_name").alias("username"),
        pluck(F.col("entities.hashtags"), "text").alias("hashtags"),
        F.col("user.followers_count").alias("followers"),
        F.col("lang").alias("language"),
        F.col("retweeted_status").isNotNull().alias("is_retweet"),
    )


def hashtags_in_text(objects: DataFrame) -> DataFrame:
    """Hashtags written in each tweet's text, and their label joined by '_'."""
    tags = extract_hashtags("full_text")
    return objects.select("id", tags.alias("hashtags"), F.array_join(tags, "_").alias("label"))


def tagged_tweets(objects: DataFrame, hashtag: str) -> DataFrame:
    """All original tweets carrying a hashtag entity (case ignored)."""
    wanted = hashtag.lower()
    has_tag = F.coalesce(F.exists("entities.hashtags", lambda h: F.lower(h["text"]) == wanted), F.lit(False))
    return unique_tweets(objects.where(has_tag & F.col("retweeted_status").isNull()))


def search_tweets(objects: DataFrame, hashtag: str, limit: int = 1000) -> DataFrame:
    """The newest original tweets carrying a hashtag entity (case ignored), at most ``limit``."""
    return tagged_tweets(objects, hashtag).orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(limit)


def scraper_rows(objects: DataFrame, *keep: str) -> DataFrame:
    """Tweets in the scraper's CSV shape, hashtags written as a list literal, after the columns to keep."""
    flat = flatten_tweets(objects, *keep)
    return flat.select(*keep, "id", "date", "tweet", "username", list_literal("hashtags").alias("all_hashtags"),
                       "followers", "language")


EXPORT_DDL = ("id bigint, date string, tweet string, username string, all_hashtags string, "
              "followers bigint, language string")


def search_export(spark: SparkSession, objects: DataFrame, hashtag: str, path: str, limit: int = 1000) -> DataFrame:
    """Search, flatten and export as headed CSV (replacing earlier output); return the rows read back."""
    files.write_csv(scraper_rows(search_tweets(objects, hashtag, limit)), path)
    return files.read_csv(spark, path, EXPORT_DDL, multiline=True)


def retweet_share(objects: DataFrame) -> DataFrame:
    """Original tweets and retweets per language."""
    tweets = unique_tweets(objects)
    agg = tweets.groupBy(F.col("lang").alias("language")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count("retweeted_status").alias("retweets"),
    )
    return agg.withColumn("share", F.col("retweets") / F.col("tweets"))


def user_activity(objects: DataFrame) -> DataFrame:
    """Per user: tweets, originals, first and last time, largest audience."""
    tweets = unique_tweets(objects).where(F.col("user.screen_name").isNotNull())
    return tweets.groupBy(F.col("user.screen_name").alias("username")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(F.col("retweeted_status").isNull(), F.lit(1))).alias("originals"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.max("user.followers_count").alias("max_followers"),
    )


def _entity_tags() -> F.Column:
    return F.array_distinct(F.transform(F.col("entities.hashtags"), lambda h: F.lower(h["text"])))


def hashtag_daily_trend(objects: DataFrame) -> DataFrame:
    """Tweets per lower-cased hashtag entity and UTC day."""
    tagged = unique_tweets(objects).select(utc_day("created_at").alias("day"),
                                           F.explode(_entity_tags()).alias("hashtag"))
    return tagged.where(F.col("hashtag").isNotNull()).groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("tweets"))


def hashtag_cooccurrence(objects: DataFrame) -> DataFrame:
    """Tweets carrying both hashtags of each unordered pair (lower-cased entities)."""
    pairs = explode_pairs(unique_tweets(objects), _entity_tags(), a="tag_a", b="tag_b")
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("tweets"))


def language_classifier(objects: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Learn tweet language from text; predict it for the held-out tweets.

    Labelled tweets (language known and not 'und') whose id is a multiple of
    ``holdout_every`` are held out; the model trains on the rest and sees
    only the text: lower-cased character trigram counts (hashed into a fixed
    number of features, so the model's size never grows with the data) and
    multinomial naive Bayes, which trains in a single pass.
    """
    labelled = unique_tweets(objects).where(F.col("lang").isNotNull() & (F.col("lang") != "und"))
    labelled = labelled.select("id", "lang", F.coalesce("full_text", F.lit("")).alias("text"))
    # Deduplicated once; the label indexer and the classifier each read it.
    labelled = checkpointed(labelled)
    held_out = (F.col("id") % holdout_every) == 0
    train, test = labelled.where(~held_out), labelled.where(held_out)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="lang", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="chars", pattern="", toLowercase=True, minTokenLength=1),
        NGram(n=3, inputCol="chars", outputCol="trigrams"),
        HashingTF(inputCol="trigrams", outputCol="features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
    ])
    model = pipeline.fit(train)
    labels = model.stages[0].labelsArray[0]
    to_lang = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_lang.transform(model.transform(test)).select("id", "lang", "predicted")


# ---------------------------------------------------------------- entry points taking (spark, tables)

def _snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return tweet_snapshot(clean_tweets(read_input(spark, tables, "tweet_rows")))


def _objects(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, "tweet_objects")


def tweets_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the scraped batch and append it to a fresh history table; return the history."""
    database = catalog.run_database(spark, "tweets")
    catalog.append_table(clean_tweets(read_input(spark, tables, "tweet_rows")), f"{database}.{HISTORY_TABLE}")
    return spark.table(f"{database}.{HISTORY_TABLE}")


def tweet_batch_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the batch job on an empty history; the resulting snapshot."""
    database = catalog.run_database(spark, "tweets")
    return batch_job(spark, read_input(spark, tables, "tweet_rows"), database)


def tweet_snapshot_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge monthly batches into the keyed snapshot; the final table."""
    database = catalog.run_database(spark, "tweets")
    return snapshot_upsert(spark, read_input(spark, tables, "tweet_rows"), database)


def tweets_language_count(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot tweets in the counted language."""
    return language_count(_snapshot(spark, tables))


def tweets_top_language(spark: SparkSession, tables: str) -> DataFrame:
    """The language with the most snapshot tweets."""
    return top_language(_snapshot(spark, tables))


def tweets_peak_day(spark: SparkSession, tables: str) -> DataFrame:
    """The busiest day of the peak language."""
    return peak_language_day(_snapshot(spark, tables))


def tweets_daily_language_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot tweets per day and language."""
    return daily_language_counts(_snapshot(spark, tables))


def tweets_hashtag_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot tweets carrying each hashtag, case ignored."""
    return hashtag_counts(_snapshot(spark, tables))


def tweets_top_users(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most active user names per language."""
    return top_users(_snapshot(spark, tables))


def tweets_followers_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Tweets, users and follower counts per language."""
    return followers_by_language(_snapshot(spark, tables))


def tweet_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies over the cleaned snapshot texts."""
    return count_words(_snapshot(spark, tables), "tweet")


def approx_distinct_users_per_language(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users per language of the cleaned rows."""
    return approx_users_per_language(clean_tweets(read_input(spark, tables, "tweet_rows")))


def tweet_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Tweet objects flattened to the scraper's columns."""
    return flatten_tweets(_objects(spark, tables))


def hashtag_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Hashtags written in each tweet's text, and their joined label."""
    return hashtags_in_text(_objects(spark, tables))


def tweet_search_export_job(spark: SparkSession, tables: str, hashtag: str = "covid19") -> DataFrame:
    """Search, flatten and export tweets carrying the hashtag; the rows read back."""
    return search_export(spark, _objects(spark, tables), hashtag, scratch_path(spark, "tweet-export"))


def tweet_retweet_share(spark: SparkSession, tables: str) -> DataFrame:
    """Original tweets and retweets per language."""
    return retweet_share(_objects(spark, tables))


def tweet_user_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per user: tweets, originals, first and last time, largest audience."""
    return user_activity(_objects(spark, tables))


def tweet_hashtag_daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Tweets per hashtag and UTC day."""
    return hashtag_daily_trend(_objects(spark, tables))


def tweet_hashtag_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Tweets carrying both hashtags of each pair."""
    return hashtag_cooccurrence(_objects(spark, tables))


def tweet_language_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out language predictions from the tweet text."""
    return language_classifier(_objects(spark, tables))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TWEETS_CLEAN_SQL = r"""
SELECT date,
       regexp_replace(replace(tweet, chr(10), ' '), '[^\p{L}\p{N}\p{P}\p{Z}]', '', 'g') AS tweet,
       replace(regexp_replace(username, '^b''(.*)''$', '\1', 's'), '''', '') AS username,
       regexp_replace(all_hashtags, '[\[\]'']', '', 'g') AS all_hashtags,
       followers, languange AS language
FROM tweet_rows
"""

TWEET_SNAPSHOT_SQL = f"""
SELECT date, tweet, username, all_hashtags, followers, language FROM (
  SELECT *, row_number() OVER (PARTITION BY date, username, language
                               ORDER BY tweet ASC NULLS LAST, all_hashtags ASC NULLS LAST,
                                        followers ASC NULLS LAST) AS rn
  FROM ({TWEETS_CLEAN_SQL})) WHERE rn = 1
"""

_DAY = "CAST(TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S') AS DATE)"

TWEETS_LANGUAGE_COUNT_SQL = f"""
SELECT language, count(*) AS total FROM ({TWEET_SNAPSHOT_SQL}) WHERE language = '{COUNTED_LANGUAGE}'
GROUP BY language
"""

TWEETS_TOP_LANGUAGE_SQL = f"""
SELECT language, count(*) AS total FROM ({TWEET_SNAPSHOT_SQL}) GROUP BY language
ORDER BY total DESC, language ASC NULLS LAST LIMIT 1
"""

TWEETS_PEAK_DAY_SQL = f"""
SELECT {_DAY} AS day, '{PEAK_LANGUAGE}' AS language, count(*) AS total FROM ({TWEET_SNAPSHOT_SQL})
WHERE language = '{PEAK_LANGUAGE}' GROUP BY 1 ORDER BY total DESC, day ASC NULLS LAST LIMIT 1
"""

TWEETS_DAILY_LANGUAGE_COUNTS_SQL = f"""
SELECT {_DAY} AS day, language, count(*) AS total FROM ({TWEET_SNAPSHOT_SQL}) GROUP BY 1, 2
"""

TWEETS_HASHTAG_COUNTS_SQL = f"""
WITH tags AS (
  SELECT DISTINCT rid, lower(trim(tag, ' ')) AS hashtag
  FROM (SELECT row_number() OVER () AS rid, unnest(string_split(all_hashtags, ',')) AS tag
        FROM ({TWEET_SNAPSHOT_SQL})))
SELECT hashtag, count(*) AS tweets FROM tags WHERE hashtag <> '' GROUP BY hashtag
"""

TWEETS_TOP_USERS_SQL = f"""
WITH counts AS (SELECT language, username, count(*) AS tweets FROM ({TWEET_SNAPSHOT_SQL}) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY language ORDER BY tweets DESC, username ASC NULLS LAST) AS rank
           FROM counts)
SELECT language, CAST(rank AS INTEGER) AS rank, username, tweets FROM ranked WHERE rank <= 10
"""

TWEETS_FOLLOWERS_BY_LANGUAGE_SQL = f"""
WITH s AS (SELECT *, CASE WHEN regexp_full_match(followers, '[0-9]+') THEN TRY_CAST(followers AS BIGINT) END AS f
           FROM ({TWEET_SNAPSHOT_SQL}))
SELECT language, count(*) AS tweets, count(DISTINCT username) AS users, avg(f) AS avg_followers,
       max(f) AS max_followers
FROM s GROUP BY language
"""

TWEET_WORD_COUNT_SQL = rf"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(tweet, '[ \t\n\v\f\r]+')) AS word FROM ({TWEET_SNAPSHOT_SQL})
  WHERE tweet IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

_UNIQUE_OBJECTS = "(SELECT * FROM tweet_objects QUALIFY row_number() OVER (PARTITION BY id) = 1)"

TWEET_FLATTEN_SQL = """
SELECT id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS date,
       replace(full_text, chr(10), ' ') AS tweet, "user".screen_name AS username,
       list_transform(entities.hashtags, lambda h: h.text) AS hashtags, "user".followers_count AS followers,
       lang AS language, retweeted_status IS NOT NULL AS is_retweet
FROM tweet_objects
"""

HASHTAG_EXTRACT_SQL = r"""
SELECT id, regexp_extract_all(full_text, '#([\p{L}\p{N}_]+)', 1) AS hashtags,
       array_to_string(regexp_extract_all(full_text, '#([\p{L}\p{N}_]+)', 1), '_') AS label
FROM tweet_objects
"""

TWEET_SEARCH_EXPORT_JOB_SQL = f"""
SELECT id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS date,
       replace(full_text, chr(10), ' ') AS tweet, "user".screen_name AS username,
       '[' || array_to_string(list_transform(entities.hashtags, lambda h: '''' || h.text || ''''), ', ') || ']'
         AS all_hashtags,
       "user".followers_count AS followers, lang AS language
FROM {_UNIQUE_OBJECTS}
WHERE retweeted_status IS NULL AND len(list_filter(entities.hashtags, lambda h: lower(h.text) = 'covid19')) > 0
ORDER BY created_at DESC, id ASC LIMIT 1000
"""

TWEET_RETWEET_SHARE_SQL = f"""
SELECT lang AS language, count(*) AS tweets, count(retweeted_status) AS retweets,
       count(retweeted_status) / count(*) AS share
FROM {_UNIQUE_OBJECTS} GROUP BY lang
"""

TWEET_USER_ACTIVITY_SQL = f"""
SELECT "user".screen_name AS username, count(*) AS tweets, count(*) FILTER (WHERE retweeted_status IS NULL) AS originals,
       min(created_at) AS first_at, max(created_at) AS last_at, max("user".followers_count) AS max_followers
FROM {_UNIQUE_OBJECTS} WHERE "user".screen_name IS NOT NULL GROUP BY 1
"""

TWEET_HASHTAG_DAILY_TREND_SQL = f"""
SELECT day, hashtag, count(DISTINCT id) AS tweets FROM (
  SELECT id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, lower(unnest(entities.hashtags).text) AS hashtag
  FROM {_UNIQUE_OBJECTS}) WHERE hashtag IS NOT NULL GROUP BY 1, 2
"""

TWEET_HASHTAG_COOCCURRENCE_SQL = f"""
WITH tags AS (SELECT DISTINCT id, lower(unnest(entities.hashtags).text) AS tag FROM {_UNIQUE_OBJECTS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tweets
FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2
"""

TWEETS_SNAPSHOT_SQL = TWEET_SNAPSHOT_SQL

TWEET_SEARCH_SQL = f"""
SELECT * FROM {_UNIQUE_OBJECTS}
WHERE retweeted_status IS NULL AND len(list_filter(entities.hashtags, lambda h: lower(h.text) = 'covid19')) > 0
ORDER BY created_at DESC, id ASC LIMIT 1000
"""


def tweets_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned, deduplicated snapshot of the scraped rows."""
    return _snapshot(spark, tables)


def tweet_search(spark: SparkSession, tables: str, hashtag: str = "covid19") -> DataFrame:
    """Newest original tweets carrying the hashtag, as tweet objects."""
    return search_tweets(_objects(spark, tables), hashtag)
