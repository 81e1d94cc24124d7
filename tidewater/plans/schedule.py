"""Scheduled tweet runs, replayed over everything that has landed.

Every day has a few runs at fixed local times. A run searches the tweets
posted since the run before, exports them as CSV, appends them to the history
and rebuilds the snapshot and its reports. A backfill does the work of all
past runs at once: tweets are dealt to the runs that would have fetched them,
and what the snapshot looked like after each run follows from when its rows
first appeared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_utc, utc_text
from tidewater.plans import tweets
from tidewater.schemas import TWEET_CSV_COLUMNS
from tidewater.session import read_input, scratch_path
from tidewater.sources import catalog, files

RUN_HOURS = (8, 12, 17, 22)
RUN_ZONE = "Asia/Jakarta"
#: How a run's folder of exported tweets is named, in UTC.
RUN_FORMAT = "yyyy-MM-dd-HHmm"


def first_run(at: Column, hours: tuple[int, ...] = RUN_HOURS, zone: str = RUN_ZONE) -> Column:
    """The first scheduled run at or after an instant; ``hours`` are local times in ``zone``."""
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit(zone), at.cast("timestamp_ntz")))
    runs = [F.convert_timezone(F.lit(zone), F.current_timezone(), F.date_add(day, later).cast("timestamp_ntz") + F.expr(f"INTERVAL {hour} HOURS")).cast("timestamp")
            for later in (0, 1) for hour in hours]
    return F.array_min(F.filter(F.array(*runs), lambda run: run >= at))


def run_report(fetched: DataFrame) -> DataFrame:
    """Per run: tweets fetched, history and snapshot rows after it, and the snapshot's most frequent language.

    ``fetched`` has one row per cleaned tweet with its ``run``. A snapshot row
    counts from the run that first fetched its key. Since counts only grow, a
    language can take the lead only in a run that adds to it.
    """
    counts = fetched.groupBy("run").agg(F.count(F.lit(1)).alias("fetched"))
    first = fetched.groupBy(*tweets.SNAPSHOT_KEYS).agg(F.min("run").alias("run"))
    added = first.groupBy("run", "language").agg(F.count(F.lit(1)).alias("added"))
    grown = added.withColumn("rows", F.sum("added").over(Window.partitionBy("language").orderBy("run")))
    # The smallest of these has the most rows; ties go to the smallest language, null last.
    lead = F.struct(-F.col("rows"), F.col("language").isNull(), F.col("language").alias("language"))
    steps = counts.join(grown.groupBy("run").agg(F.sum("added").alias("added"), F.min(lead).alias("lead")), "run", "left")
    # One row per run goes through this window: a few for each day of history.
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        parse_utc("run", RUN_FORMAT).alias("run_time"), "fetched", F.sum("fetched").over(so_far).alias("history_rows"),
        F.sum("added").over(so_far).alias("snapshot_rows"), F.min("lead").over(so_far)["language"].alias("top_language"))


def backfill(spark: SparkSession, objects: DataFrame, folder: str, database: str, hashtag: str = "covid19") -> DataFrame:
    """Replay all runs for a hashtag: export, history, snapshot and language reports; returns one row per run.

    Every run's tweets land in a CSV folder of their own below ``folder``.
    The history in ``database`` grows by them; replaying the same tweets again
    leaves the snapshot as it is. A run that fetched nothing has no row.
    """
    found = tweets.tagged_tweets(objects, hashtag).withColumn("run", utc_text(first_run(F.col("created_at")), RUN_FORMAT))
    export = tweets.scraper_rows(found, "run").withColumnRenamed("language", "languange").select(*TWEET_CSV_COLUMNS, "run")
    files.write_csv(export.hint("rebalance", "run"), folder, partition_by=("run",))
    ddl = ", ".join(f"{column} string" for column in [*TWEET_CSV_COLUMNS, "run"])
    landed = files.read_csv(spark, folder, ddl, multiline=True)
    tweets.batch_job(spark, landed, database)
    return run_report(landed.select("run", "date", F.col("languange").alias("language"), tweets.unwrap_bytes_literal("username").alias("username")))


def tweet_schedule_backfill(spark: SparkSession, tables: str, hashtag: str = "covid19") -> DataFrame:
    """Replay the four daily runs over all landed tweet objects."""
    return backfill(spark, read_input(spark, tables, "tweet_objects"), scratch_path(spark, "tweet-runs"), catalog.run_database(spark, "runs"), hashtag)


# ---------------------------------------------------------------- reference SQL (DuckDB, over tweet_objects)

TWEET_SCHEDULE_BACKFILL_SQL = r"""
WITH found AS (
  SELECT any_value(created_at AT TIME ZONE 'UTC') AS posted, any_value("user".screen_name) AS name, nullif(any_value(lang), '') AS lang
  FROM tweet_objects
  WHERE retweeted_status IS NULL AND len(list_filter(entities.hashtags, lambda h: lower(h.text) = 'covid19')) > 0 GROUP BY id),
dealt AS (
  SELECT date_trunc('second', posted) AS date, lang,
         replace(regexp_replace(nullif(name, ''), '^b''(.*)''$', '\1', 's'), '''', '') AS username,
         (SELECT min(run) FROM (SELECT date_trunc('day', posted + INTERVAL 7 HOUR) + to_hours(h) - INTERVAL 7 HOUR AS run
                                FROM (VALUES (8), (12), (17), (22), (32)) AS hours(h)) WHERE run >= posted) AS run
  FROM found),
runs AS (SELECT run, count(*) AS fetched FROM dealt GROUP BY run),
keys AS (SELECT date, username, lang, min(run) AS run FROM dealt GROUP BY ALL),
leads AS (
  SELECT runs.run, lang, count(*) AS n FROM runs JOIN keys ON keys.run <= runs.run GROUP BY ALL)
SELECT run AS run_time, fetched, CAST(sum(fetched) OVER (ORDER BY run) AS BIGINT) AS history_rows,
       (SELECT CAST(sum(n) AS BIGINT) FROM leads WHERE leads.run = runs.run) AS snapshot_rows,
       (SELECT lang FROM leads WHERE leads.run = runs.run ORDER BY n DESC, lang NULLS LAST LIMIT 1) AS top_language
FROM runs
"""
