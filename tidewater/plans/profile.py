"""Profiles of source tables, taken before they are loaded: what is missing, blank, repeated or overlong."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import RETAIL_SCHEMA, TRACK_SCHEMA, TWEET_CSV_SCHEMA, COVID_COLUMNS
from tidewater.session import read_input

SOURCES = ("covid_daily", "retail_lines", "tweet_rows", "track_catalog")
BLANK_TEXT = r"^[ \t\n\r\x0B\f]*\z"


def _as_text(field: T.StructField) -> F.Column:
    """A value as text such that equal values, and no others, have equal texts."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0).cast(field.dataType)  # -0.0 becomes 0.0
    return value.cast("string")


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table of plain values, also if it has no rows.

    All cells are counted by column and value first, which combines repeated
    values before anything is shuffled; every figure follows from these counts.
    """
    fields = table.schema.fields
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    cells = table.select(F.explode(F.array(*(F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields))).alias("cell"))
    counts = cells.groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    columns = table.sparkSession.createDataFrame([(f.name, None, 0) for f in fields], "column_name string, value string, n long")
    text, given = F.col("column_name").isin(texts), F.col("value").isNotNull()
    return counts.union(columns).groupBy(F.lit(name).alias("table_name"), "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(given, 0).otherwise(F.col("n"))).alias("nulls"),
        F.sum(F.when(text & F.col("value").rlike(BLANK_TEXT), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(given, F.col("n"))), F.lit(0)).alias("top_rows"),
        F.max(F.when(text, F.length("value"))).cast("long").alias("max_length"))


def source_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Every column of the raw sources with its gaps, blanks, repetition and longest text."""
    return reduce(DataFrame.union, (profile_columns(read_input(spark, tables, name), name) for name in SOURCES))


# ---------------------------------------------------------------- reference SQL (DuckDB, over the four sources)

def _column_sql(table: str, column: str, text: bool) -> str:
    blanks = f"""count(*) FILTER (regexp_full_match("{column}", '[ \\t\\n\\r\\x0B\\f]*'))""" if text else "0"
    longest = f'max(length("{column}"))' if text else "NULL"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count("{column}") AS nulls,
  {blanks} AS blanks, count(DISTINCT "{column}") AS distinct_values,
  coalesce((SELECT max(n) FROM (SELECT count("{column}") AS n FROM {table} GROUP BY "{column}")), 0) AS top_rows,
  CAST({longest} AS BIGINT) AS max_length FROM {table}"""


SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(
    [_column_sql("covid_daily", column, True) for column, _ in COVID_COLUMNS]
    + [_column_sql(table, f.name, isinstance(f.dataType, T.StringType))
       for table, schema in (("retail_lines", RETAIL_SCHEMA), ("tweet_rows", TWEET_CSV_SCHEMA), ("track_catalog", TRACK_SCHEMA)) for f in schema])
