"""A live chart of the songs most mentioned in the last 24 hours, renewed every hour.

The stream counts messages per hour of arrival and track. A chart adds up 24
of those hours, so every message is counted once, not once per chart. After
each micro-batch the charts of the days that it touched are ranked again and
replace their partitions of the published table; older days stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.parsing import utc_day
from tidewater.operators.grouping import rank_within
from tidewater.sources import catalog
from tidewater.streaming.batches import read_latest, start_batches
from tidewater.streaming.landing import parse_stream

CHART_TABLE = "song_chart"
CHART_SIZE = 10
CHART_HOURS = 24
CHART_DDL = "chart_time timestamp, position int, id string, name string, artists string, mentions long, chart_day date"
HOURLY_SCHEMA = "hour timestamp, id_song string, mentions long"
#: How long an hour's counts stay in the stream's state after it has ended.
LATENESS = "5 days"


def hourly_counts(records: DataFrame) -> DataFrame:
    """Messages per hour of arrival and named track, re-sent copies included."""
    mentions = parse_stream(records, "timestamp").where("id_song <> ''").withWatermark("timestamp", LATENESS)
    counts = mentions.groupBy(F.window("timestamp", "1 hour"), "id_song").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.select(F.col("window.start").alias("hour"), "id_song", "mentions")


def rank_charts(hours: DataFrame, tracks: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """The ``size`` most mentioned catalogue tracks of the 24 hours before every full hour; ties go to the smallest id."""
    known = hours.join(tracks.select(F.col("id").alias("id_song")).distinct(), "id_song", "left_semi")
    later = F.sequence(F.col("hour") + F.expr("INTERVAL 1 HOUR"), F.col("hour") + F.expr(f"INTERVAL {CHART_HOURS} HOURS"), F.expr("INTERVAL 1 HOUR"))
    totals = (known.select(F.explode(later).alias("chart_time"), F.col("id_song").alias("id"), "mentions")
              .groupBy("chart_time", "id").agg(F.sum("mentions").alias("mentions")))
    top = rank_within(totals, ["chart_time"], [F.desc("mentions"), F.asc("id")], size, "position")
    titles = tracks.select("id", "name", "artists").dropDuplicates(["id"])
    return top.join(titles, "id").select("chart_time", "position", "id", "name", "artists", "mentions")


def start_charts(records: DataFrame, tracks: DataFrame, folder: str, database: str, *, processing_time: str | None = None) -> StreamingQuery:
    """Count arriving messages and keep the charts in ``database`` up to date.

    ``tracks`` is the cleaned catalogue. Counts and checkpoint live in
    ``folder``, so a restarted stream goes on where it stopped.
    """
    spark = tracks.sparkSession
    table = f"{database}.{CHART_TABLE}"
    catalog.ensure_database(spark, database)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({CHART_DDL}) USING parquet PARTITIONED BY (chart_day)")

    def publish(batch: DataFrame) -> None:
        session = batch.sparkSession
        # Whole days are replaced, so charts are ranked from the first touched day on.
        since = batch.agg(F.min(utc_day(F.col("hour") + F.expr("INTERVAL 1 HOUR")))).first()[0]
        if since is None:
            return
        hours = read_latest(session, f"{folder}/hours", ["hour", "id_song"], HOURLY_SCHEMA)
        charts = rank_charts(hours.where(utc_day("hour") >= F.date_sub(F.lit(since), 2)), tracks)
        days = charts.withColumn("chart_day", utc_day("chart_time")).where(F.col("chart_day") >= F.lit(since))
        with catalog.session_setting(session, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            # A day holds 240 rows at most: one file each.
            days.repartition("chart_day").write.insertInto(table, overwrite=True)

    return start_batches(hourly_counts(records), f"{folder}/hours", f"{folder}/checkpoint", output_mode="update",
                         then=publish, processing_time=processing_time)


def read_charts(spark: SparkSession, database: str) -> DataFrame:
    """All published charts."""
    return spark.table(f"{database}.{CHART_TABLE}").drop("chart_day")
