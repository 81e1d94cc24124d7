"""Refresh a lasting warehouse from headed CSV exports.

One run reads the four exports of a folder and publishes the COVID, retail,
tweet and catalogue tables under names that stay the same, so later jobs find
them with ``spark.table``. Another run replaces the reports and appends its
tweets to the history.

    python -m tidewater warehouse.refresh --set folder=/data/exports
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import covid as covid_plans
from tidewater.plans import retail as retail_plans
from tidewater.plans import tracks as track_plans
from tidewater.plans import tweets as tweet_plans
from tidewater.schemas import COVID_COLUMNS, RETAIL_SCHEMA, TRACK_SCHEMA, TWEET_CSV_SCHEMA
from tidewater.session import checkpointed
from tidewater.sources import catalog, files

#: Columns whose sum describes a report; a table has one of them at most.
MEASURES = ["avg_new_cases", "new_cases", "total_quantity", "total"]
RAW_COVID_DDL = ", ".join(f"{name} string" for name, _ in COVID_COLUMNS)


def refresh(spark: SparkSession, folder: str, covid: str = "covid", retail: str = "retail", tweets: str = "tweets",
            tracks: str = "tracks") -> DataFrame:
    """Read covid_daily, retail_lines, tweet_rows and track_catalog below ``folder`` and publish all tables.

    The other parameters name the databases; they are created on the first
    run and used again by later ones. Returns one row per published table:
    table_name (with its database), rows, and total, the sum of its measure.
    """
    def export(name: str, schema) -> DataFrame:
        return files.read_csv(spark, f"{folder}/{name}", schema, multiline=True)

    covid_plans.statistics_job(spark, export("covid_daily", RAW_COVID_DDL), covid)
    retail_plans.reports_job(spark, export("retail_lines", RETAIL_SCHEMA), retail)
    tweet_plans.batch_job(spark, export("tweet_rows", TWEET_CSV_SCHEMA), tweets)
    catalog.ensure_database(spark, tracks)
    catalog.write_table(track_plans.clean_tracks(export("track_catalog", TRACK_SCHEMA)), f"{tracks}.{track_plans.CATALOG_TABLE}")
    return table_sizes(spark, published_tables(covid, retail, tweets, tracks))


def published_tables(covid: str, retail: str, tweets: str, tracks: str) -> list[str]:
    """Names of the tables that a refresh publishes into these databases."""
    tables = {
        covid: [covid_plans.AVERAGE_TABLE, covid_plans.PEAK_TABLE],
        retail: list(retail_plans.REPORT_NAMES),
        tweets: [tweet_plans.HISTORY_TABLE, tweet_plans.SNAPSHOT_TABLE, tweet_plans.LANGUAGE_COUNT_TABLE,
                 tweet_plans.TOP_LANGUAGE_TABLE, tweet_plans.PEAK_DAY_TABLE],
        tracks: [track_plans.CATALOG_TABLE],
    }
    return [f"{database}.{table}" for database, names in tables.items() for table in names]


def table_sizes(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and summed measure of each table as they are now, also of empty ones."""
    sizes = None
    for name in names:
        table = spark.table(name)
        measure = next((F.sum(c) for c in MEASURES if c in table.columns), F.lit(None))
        row = table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), measure.cast("double").alias("total"))
        sizes = row if sizes is None else sizes.union(row)
    return checkpointed(sizes)
