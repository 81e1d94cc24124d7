"""Erase users from the stored tweets and everything published from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import tweets
from tidewater.session import checkpointed, read_input
from tidewater.sources import catalog

STORED = (tweets.HISTORY_TABLE, tweets.SNAPSHOT_TABLE)
REPORTS = (tweets.LANGUAGE_COUNT_TABLE, tweets.TOP_LANGUAGE_TABLE, tweets.PEAK_DAY_TABLE)


def erase_users(spark: SparkSession, names: DataFrame, database: str) -> None:
    """Remove all rows of the users in ``names`` (username) from a database of tweets, and renew its reports.

    Names compare exactly and may be any number. History and snapshot are
    written anew under their own names, so no file of theirs keeps an erased
    row. The snapshot keeps rows per user, so it needs no rebuilding. A run
    that was interrupted can simply be repeated.
    """
    # The names may come from the very tables that change.
    gone = checkpointed(names.select("username").distinct())
    for table in STORED:
        catalog.rewrite_table(spark, f"{database}.{table}", lambda rows: rows.join(gone, "username", "left_anti").select(*rows.columns))
    tweets.publish_reports(spark.table(f"{database}.{tweets.SNAPSHOT_TABLE}"), database)


def _rows(spark: SparkSession, database: str) -> dict[str, int]:
    return {table: spark.table(f"{database}.{table}").count() for table in (*STORED, *REPORTS)}


def tweet_erasure_job(spark: SparkSession, tables: str, ending: str = "7") -> DataFrame:
    """Store and publish all tweets, erase the users whose names have an ending, and compare the tables' sizes."""
    database = catalog.run_database(spark, "erasure")
    tweets.batch_job(spark, read_input(spark, tables, "tweet_rows"), database)
    before = _rows(spark, database)
    history = spark.table(f"{database}.{tweets.HISTORY_TABLE}")
    erase_users(spark, history.where(F.col("username").endswith(ending)), database)
    after = _rows(spark, database)
    totals = {table: spark.table(f"{database}.{table}").agg(F.max("total")).first()[0] for table in REPORTS}
    return spark.createDataFrame([(t, before[t], after[t], totals.get(t)) for t in before],
                                 "table_name string, rows_before long, rows_after long, total_after long")


# ---------------------------------------------------------------- reference SQL (DuckDB, over tweet_rows)

def _sizes_sql() -> str:
    stored = {tweets.HISTORY_TABLE: tweets.TWEETS_CLEAN_SQL, tweets.SNAPSHOT_TABLE: tweets.TWEET_SNAPSHOT_SQL}
    reports = {tweets.LANGUAGE_COUNT_TABLE: tweets.TWEETS_LANGUAGE_COUNT_SQL, tweets.TOP_LANGUAGE_TABLE: tweets.TWEETS_TOP_LANGUAGE_SQL,
               tweets.PEAK_DAY_TABLE: tweets.TWEETS_PEAK_DAY_SQL}
    # The reports read the snapshot, whose user names are clean.
    keep = f"(SELECT * FROM ({tweets.TWEET_SNAPSHOT_SQL}) WHERE username IS NULL OR NOT ends_with(username, '7'))"
    parts = [f"SELECT '{t}' AS table_name, count(*) AS rows_before, count(*) FILTER (username IS NULL OR NOT ends_with(username, '7')) AS rows_after, "
             f"NULL::BIGINT AS total_after FROM ({sql})" for t, sql in stored.items()]
    for table, sql in reports.items():
        after = sql.replace(f"({tweets.TWEET_SNAPSHOT_SQL})", keep)
        parts.append(f"SELECT '{table}', (SELECT count(*) FROM ({sql})), count(*), CAST(max(total) AS BIGINT) FROM ({after})")
    return "\nUNION ALL\n".join(parts)


TWEET_ERASURE_JOB_SQL = _sizes_sql()
