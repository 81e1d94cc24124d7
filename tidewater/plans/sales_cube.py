"""Retail sales by month, country and product with every subtotal, as a dashboard reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import utc_day
from tidewater.plans.retail import RETAIL_CLEAN_SQL, clean_sales
from tidewater.session import read_input


def sales_cube(clean: DataFrame) -> DataFrame:
    """Units, revenue, invoices and customers at all eight levels of month, country and stock code.

    by_month, by_country and by_stock tell which dimensions a row is split by,
    so that a null country and the total over all countries stay apart.
    Undated lines are left out; without lines there is no grand total either.
    """
    lines = clean.where(F.col("invoicedate").isNotNull()).withColumn("month_start", F.trunc(utc_day("invoicedate"), "month"))
    split = {"by_month": "month_start", "by_country": "country", "by_stock": "stockcode"}
    cube = lines.cube(*split.values()).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in split.items()),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unitprice")).alias("revenue"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.count_distinct("customerid").alias("customers"))
    return cube.select(*split, *split.values(), "units", "revenue", "invoices", "customers")


def retail_sales_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Sales at every level of month, country and product."""
    return sales_cube(clean_sales(read_input(spark, tables, "retail_lines")))


# ---------------------------------------------------------------- reference SQL (DuckDB, over retail_lines)

RETAIL_SALES_CUBE_SQL = f"""
SELECT grouping(month_start) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(stockcode) = 0 AS by_stock,
       month_start, country, stockcode, CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * unitprice) AS revenue,
       count(DISTINCT invoiceno) AS invoices, count(DISTINCT customerid) AS customers
FROM (SELECT *, CAST(date_trunc('month', invoicedate) AS DATE) AS month_start FROM ({RETAIL_CLEAN_SQL}) WHERE invoicedate IS NOT NULL)
GROUP BY CUBE (month_start, country, stockcode) HAVING count(*) > 0
"""
