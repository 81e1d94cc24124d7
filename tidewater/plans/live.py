"""Jobs on a live topic, started by server and topic name.

Every job keeps its files and checkpoint in a folder on shared storage and
goes on from there when it is started again. From the command line:

    python -m tidewater live.land_topic --set servers=host:9092 --set topic=track-mentions --set folder=/data/mentions
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans import mentions as mention_plans
from tidewater.plans import tracks as track_plans
from tidewater.sources import catalog
from tidewater.sources.topics import read_topic
from tidewater.streaming import charts, landing, words
from tidewater.streaming.batches import run_to_end


def land_topic(spark: SparkSession, servers: str, topic: str, folder: str, every: str = "10 seconds") -> StreamingQuery:
    """Land the topic's mentions from the earliest offset as CSV files, until stopped."""
    records = read_topic(spark, servers, topic, "earliest")
    return landing.land_mentions(records, f"{folder}/landed", f"{folder}/checkpoint", processing_time=every)


def count_topic_words(spark: SparkSession, servers: str, topics: str, folder: str) -> StreamingQuery:
    """Count and print the words of every 10-second batch of one or more topics (comma-separated), from now on, until stopped."""
    records = words.stamp_received(read_topic(spark, servers, topics, "latest"))
    return words.start_received_word_count(records, f"{folder}/counts", f"{folder}/checkpoint")


def chart_topic(spark: SparkSession, servers: str, topic: str, folder: str, catalogue: str, database: str) -> StreamingQuery:
    """Keep an hourly top ten of the topic's songs in ``database``; ``catalogue`` names the table of cleaned tracks."""
    return charts.start_charts(read_topic(spark, servers, topic, "earliest"), spark.table(catalogue), folder, database, processing_time="1 hour")


def refresh_topic_ranking(spark: SparkSession, servers: str, topic: str, folder: str, catalogue: str, database: str) -> DataFrame:
    """Land what the topic got since the last run, then rank the tracks of the ``catalogue`` table anew."""
    return refresh_ranking(spark, read_topic(spark, servers, topic, "earliest"), spark.table(catalogue), folder, database)


def refresh_ranking(spark: SparkSession, records: DataFrame, tracks: DataFrame, folder: str, database: str) -> DataFrame:
    """Land a stream's new mentions beside the earlier ones and rank every track by all landed mentions.

    The published ranking is replaced under its name. It tells each track's
    total and ``earlier_total``, its total in the ranking before (0 in the
    first one). The landed files are only read: repeated mentions are removed
    in a table of their own, so a mention that landed twice counts once.
    """
    run_to_end(landing.land_mentions(records, f"{folder}/landed", f"{folder}/checkpoint"))
    catalog.ensure_database(spark, database)
    unique = mention_plans.dedupe_job(spark, landing.read_landed(spark, f"{folder}/landed"), database)
    totals = track_plans.track_totals(track_plans.clean_tracks(tracks), unique)
    ranking = f"{database}.{track_plans.RANKING_TABLE}"
    earlier = F.lit(0).cast("long")
    if catalog.table_exists(spark, ranking):
        before = spark.table(ranking).groupBy(F.col("id").alias("_id")).agg(F.max("total").alias("_total"))
        totals = totals.join(before, F.col("id") == F.col("_id"), "left")
        earlier = F.coalesce("_total", earlier)
    catalog.replace_table(spark, totals.select("id", "artists", "name", "total", earlier.alias("earlier_total")), ranking)
    return track_plans.most_mentioned_first(spark.table(ranking))
