"""Customers over time: who comes back after a first purchase, and which purchase a return reverses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import utc_day
from tidewater.operators.asof import latest_large_enough
from tidewater.plans.retail import RETAIL_CLEAN_SQL, clean_sales
from tidewater.session import read_input


def _sold() -> F.Column:
    return ~F.col("invoiceno").startswith("C") & F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull()


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again, per calendar month (UTC).

    Lines are reduced to one row per customer and month before anything else,
    so repeated lines change nothing and a busy customer adds a few rows only.
    """
    months = clean.where(_sold()).select("customerid", F.trunc(utc_day("invoicedate"), "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customerid"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (months.withColumn("cohort_month", first)
              .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers")))
    # One row per cohort and month: every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def return_origins(clean: DataFrame) -> DataFrame:
    """Every dated return of a known customer with the purchase that it most likely reverses.

    That is the customer's latest purchase of the same stock code, not later
    than the return, of at least as many units; among equal times the one
    with the smallest invoice number. Returns without such a purchase keep
    null in its place.
    """
    dated = clean.where(F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull())
    cancelled = F.col("invoiceno").startswith("C")
    returns = dated.where(cancelled & (F.col("quantity") < 0)).select(
        "invoiceno", "stockcode", "description", "customerid", "invoicedate",
        (-F.col("quantity").cast("long")).alias("returned_units"))
    bought = dated.where(~cancelled & (F.col("quantity") > 0)).select(
        "stockcode", "customerid", "invoicedate", F.col("quantity").cast("long").alias("units"), "invoiceno")
    found = latest_large_enough(
        returns, bought, keys=["customerid", "stockcode"], time="invoicedate", least="returned_units", size="units", pick="invoiceno")
    return found.select(*returns.columns, F.col("match_pick").alias("origin_invoiceno"), F.col("match_time").alias("origin_date"))


# ---------------------------------------------------------------- entry points taking (spark, tables)

def retail_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many customers of each first-purchase month come back in later months."""
    return cohort_retention(clean_sales(read_input(spark, tables, "retail_lines")))


def retail_return_origins(spark: SparkSession, tables: str) -> DataFrame:
    """Every returned item with the purchase that it most likely reverses."""
    return return_origins(clean_sales(read_input(spark, tables, "retail_lines")))


# ---------------------------------------------------------------- reference SQL (DuckDB, over retail_lines)

RETAIL_COHORT_RETENTION_SQL = f"""
WITH bought AS (
  SELECT DISTINCT customerid, CAST(date_trunc('month', invoicedate) AS DATE) AS month FROM ({RETAIL_CLEAN_SQL})
  WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL AND NOT starts_with(invoiceno, 'C')),
cohorts AS (SELECT customerid, min(month) AS cohort_month FROM bought GROUP BY customerid),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS customers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM bought JOIN cohorts USING (customerid) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""

RETAIL_RETURN_ORIGINS_SQL = f"""
WITH dated AS (SELECT row_number() OVER () AS line, * FROM ({RETAIL_CLEAN_SQL})
               WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL)
SELECT r.invoiceno, r.stockcode, r.description, r.customerid, r.invoicedate,
       CAST(-r.quantity AS BIGINT) AS returned_units, p.invoiceno AS origin_invoiceno, p.invoicedate AS origin_date
FROM dated r LEFT JOIN dated p
  ON p.customerid = r.customerid AND p.stockcode = r.stockcode AND NOT starts_with(p.invoiceno, 'C')
     AND p.quantity >= -r.quantity AND p.invoicedate <= r.invoicedate
WHERE starts_with(r.invoiceno, 'C') AND r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY r.line ORDER BY p.invoicedate DESC NULLS LAST, p.invoiceno) = 1
"""
