"""Retail invoice lines: cleaning, deduplication and seller reports.

Descriptions are normalised, duplicate invoice lines are dropped (keeping a
fixed survivor so totals never depend on the run), and invoice times are
parsed. The reports group the cleaned lines by product, stock code, day,
country, invoice or customer.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_invoice_time, utc_day
from tidewater.functions.text import clean_description
from tidewater.operators.grouping import ascending, dedupe, descending, explode_pairs, rank_within, top_groups
from tidewater.session import checkpointed, read_input
from tidewater.sources import catalog

DEDUPE_KEYS = ["invoiceno", "stockcode", "description", "invoicedate", "customerid"]
SURVIVOR_ORDER = ["quantity", "unitprice", "country"]
# Stock code and description the seller reports filter on.
HOT_STOCK_CODE = "84077"
# Recency given to customers without a non-cancelled purchase.
NO_PURCHASE_RECENCY_DAYS = 3650
LOWEST_SALES_DESCRIPTION = "WOODEN GLIDER KIT ASSTD"


def clean_sales(raw: DataFrame) -> DataFrame:
    """Normalise descriptions, keep one line per invoice line key, parse invoice times.

    The key is (invoiceno, stockcode, cleaned description, raw invoicedate,
    customerid) with nulls equal; the survivor is the smallest by quantity,
    unit price and country, nulls last. Times are parsed after deduplication,
    so two spellings of one time stay two lines.
    """
    normalised = raw.withColumn("description", clean_description("description"))
    unique = dedupe(normalised, DEDUPE_KEYS, ascending(*SURVIVOR_ORDER))
    return unique.withColumn("invoicedate", parse_invoice_time("invoicedate")).select(*raw.columns)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw lines with an unparseable time or a missing description, one row per reason."""
    reasons = F.array(
        F.when(parse_invoice_time("invoicedate").isNull(), F.lit("bad_date")),
        F.when(F.coalesce(clean_description("description"), F.lit("")) == "", F.lit("no_description")),
    )
    return raw.select(*raw.columns, F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def _cancelled() -> F.Column:
    return F.col("invoiceno").startswith("C")


def _value() -> F.Column:
    return F.col("quantity") * F.col("unitprice")


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Per invoice: lines, units, value, cancellation flag, time and customer."""
    return clean.groupBy("invoiceno").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(_value()).alias("total_value"),
        F.first(_cancelled()).alias("cancelled"),
        F.min("invoicedate").alias("invoice_time"),
        F.min("customerid").alias("customerid"),
    )


def monthly_country_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, invoices and units per month and country; cancellations net off."""
    dated = clean.where(F.col("invoicedate").isNotNull())
    month = F.trunc(utc_day("invoicedate"), "month").alias("month_start")
    return dated.groupBy(month, "country").agg(
        F.sum(_value()).alias("revenue"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.sum("quantity").alias("units"),
    )


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Recency (last purchase), frequency (invoices) and monetary value per known customer."""
    known = clean.where(F.col("customerid").isNotNull())
    kept = ~_cancelled()
    return known.groupBy("customerid").agg(
        F.max(F.when(kept, F.col("invoicedate"))).alias("last_purchase"),
        F.count_distinct(F.when(kept, F.col("invoiceno"))).alias("invoices"),
        F.sum(_value()).alias("monetary"),
    )


def returns_by_stock(clean: DataFrame) -> DataFrame:
    """Units returned per stock code through cancellation invoices."""
    returns = clean.where(_cancelled())
    return returns.groupBy("stockcode").agg(
        (-F.sum("quantity")).alias("returned_units"),
        F.count(F.lit(1)).alias("return_lines"),
        F.count_distinct("invoiceno").alias("invoices"),
    )


def top_items_per_country(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling descriptions by units in each country."""
    sums = clean.groupBy("country", "description").agg(F.sum("quantity").alias("total_quantity"))
    ranked = rank_within(sums, ["country"], descending("total_quantity") + ascending("description"), k)
    return ranked.select("country", F.col("rank").cast("int"), "description", "total_quantity")


def description_variants(clean: DataFrame) -> DataFrame:
    """Stock codes sold under two or more cleaned descriptions, with all of them sorted."""
    pairs = clean.where(F.col("description").isNotNull()).select("stockcode", "description").distinct()
    grouped = pairs.groupBy("stockcode").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("description")).alias("descriptions"),
    )
    return grouped.where(F.col("variants") >= 2)


def stock_daily_units(clean: DataFrame) -> DataFrame:
    """Units and lines per stock code and calendar day."""
    dated = clean.where(F.col("invoicedate").isNotNull())
    return dated.groupBy("stockcode", utc_day("invoicedate").alias("day")).agg(
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def basket_pairs(clean: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Pairs of stock codes bought together in at least ``min_invoices`` invoices.

    A pair can only reach the threshold if both of its codes do, so codes in
    fewer invoices are dropped before any pair is formed (the a-priori
    property); the counts stay exact. Pairs are formed inside one invoice's
    set of codes.
    """
    lines = (clean.where(~_cancelled() & F.col("stockcode").isNotNull())
             .select("invoiceno", "stockcode").distinct())
    frequent = (lines.groupBy("stockcode").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_invoices).select("stockcode"))
    kept = lines.join(frequent, "stockcode", "left_semi")
    baskets = kept.groupBy("invoiceno").agg(F.collect_list("stockcode").alias("codes"))
    pairs = explode_pairs(baskets, "codes", a="stock_a", b="stock_b")
    counted = pairs.groupBy("stock_a", "stock_b").agg(F.count(F.lit(1)).alias("invoices"))
    return counted.where(F.col("invoices") >= min_invoices)


def quantity_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and estimated median and 90th percentile of quantity per country.

    ``percentile_approx`` keeps a fixed-size summary per country that merges
    map-side, so a large country never gathers its lines in one place; the
    rank error is at most 1/accuracy of the country's lines.
    """
    q = F.percentile_approx("quantity", [0.5, 0.9], accuracy)
    agg = clean.groupBy("country").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("country", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def seller_reports(clean: DataFrame, stock_code: str = HOT_STOCK_CODE,
                   description: str = LOWEST_SALES_DESCRIPTION) -> dict[str, DataFrame]:
    """The five best- and worst-seller reports, each a one-row top-k over the cleaned lines."""
    units = F.sum("quantity")
    hot = clean.where(F.col("stockcode") == stock_code)
    return {
        "popular_item": top_groups(clean, ["description"], units, "total_quantity"),
        "popular_stock": top_groups(clean, ["stockcode"], units, "total_quantity"),
        "popular_purchased_date": top_groups(hot.withColumn("day", utc_day("invoicedate")), ["day"],
                                             units, "total_quantity"),
        "popular_purchased_country": top_groups(hot, ["country"], units, "total_quantity"),
        "lowest_sales": top_groups(clean.where(F.col("description") == description), ["country"], units,
                                   "total_quantity", largest=False),
    }


# The five ORC tables the reports job publishes, each with the report name its row carries.
REPORT_NAMES = {
    "popular_item": "top_item", "popular_stock": "top_stock", "popular_purchased_date": "peak_day",
    "popular_purchased_country": "top_country", "lowest_sales": "lowest_country",
}


def reports_job(spark: SparkSession, raw: DataFrame, database: str, **params) -> DataFrame:
    """Clean once into a table, publish the five reports as ORC, return them as rows.

    Storing the cleaned lines once lets all five reports read them without
    recomputing the deduplication, and cuts the lineage before the reports.
    """
    catalog.ensure_database(spark, database)
    catalog.write_table(clean_sales(raw), f"{database}.sales_clean", "parquet")
    clean = spark.table(f"{database}.sales_clean")
    rows = []
    for table, report in seller_reports(clean, **params).items():
        catalog.write_table(report, f"{database}.{table}", "orc")
        stored = spark.table(f"{database}.{table}")
        rows.append(stored.select(F.lit(REPORT_NAMES[table]).alias("report"),
                                  F.col(stored.columns[0]).cast("string").alias("group_value"),
                                  "total_quantity"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def customer_segments(clean: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster known customers by recency, frequency and monetary value (k-means).

    Recency is days before the latest invoice in the data (ten years for a
    customer with only cancellations). Features are
    log-scaled and standardised so no single measure dominates; the model
    trains on all customers with Spark ML, distributed like any other job.
    """
    clean = checkpointed(clean.select("customerid", "invoiceno", "invoicedate", "quantity", "unitprice"))
    as_of = clean.agg(F.max("invoicedate")).first()[0]
    recency = F.coalesce(F.datediff(F.lit(as_of), "last_purchase"), F.lit(NO_PURCHASE_RECENCY_DAYS))
    monetary = F.coalesce("monetary", F.lit(0.0))
    features = customer_rfm(clean).select(
        "customerid", "invoices", "monetary", recency.alias("recency_days"),
        F.log1p(recency.cast("double")).alias("f_recency"),
        F.log1p(F.col("invoices").cast("double")).alias("f_frequency"),
        (F.signum(monetary) * F.log1p(F.abs(monetary))).alias("f_monetary"),
    )
    # One row per customer, read by every training pass: computed once, lineage cut.
    features = checkpointed(features)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customerid", "recency_days", F.col("invoices").alias("frequency"), "monetary", "segment")


def segment_profile(segments: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and monetary value of each customer segment."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
    )


# Days whose units are added up before averaging, and the weeks over which a period's weight fades by a factor e.
DEMAND_PERIOD_DAYS = 28
DEMAND_MEMORY_WEEKS = 20


def _typical_demand(daily: DataFrame, first_day, as_of, horizon_days: int, memory_weeks: float) -> DataFrame:
    """Per stock code seen up to ``as_of`` and day after it: a typical period's units, spread over the weekdays."""
    past = daily.where(F.col("day") <= F.lit(as_of))
    age = F.floor(F.datediff(F.lit(as_of), "day") / DEMAND_PERIOD_DAYS)
    fade = math.exp(-DEMAND_PERIOD_DAYS / 7 / memory_weeks)
    periods = (as_of - first_day).days // DEMAND_PERIOD_DAYS + 1
    all_weights = sum(fade ** k for k in range(periods))
    totals = past.groupBy("stockcode", age.alias("age")).agg(F.greatest(F.sum("units"), F.lit(0)).alias("units"))
    typical = totals.groupBy("stockcode").agg(
        F.expm1(F.sum(F.log1p("units") * F.pow(F.lit(fade), "age")) / F.lit(all_weights)).alias("level"))
    # Seven rows at most: the share of all units sold on each weekday.
    sold = {r.weekday: max(r.units or 0, 0) for r in
            past.groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("units").alias("units")).collect()}
    everything = sum(sold.values())
    shares = F.array(*[F.lit(sold.get(k, 0) / everything if everything else 1 / 7) for k in range(1, 8)])
    days = F.sequence(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), horizon_days))
    return typical.select("stockcode", "level", F.explode(days).alias("day")).select(
        "stockcode", "day", (F.col("level") * 7 / DEMAND_PERIOD_DAYS * F.element_at(shares, F.dayofweek("day"))).alias("forecast_units"))


def _stored_daily_units(clean: DataFrame):
    """Daily units, computed once for all that follows, with their first and last day."""
    daily = checkpointed(stock_daily_units(clean))
    return daily, *daily.agg(F.min("day"), F.max("day")).first()


def demand_forecast(clean: DataFrame, horizon_days: int = 28, memory_weeks: float = DEMAND_MEMORY_WEEKS) -> DataFrame:
    """Forecast daily units of every dated stock code for the ``horizon_days`` after the data ends.

    A code's units are added up per four weeks and averaged on a logarithmic
    scale over the whole history, where a period's weight fades with its age.
    Periods without sales, or with more returns than sales, count as zero.
    This forecasts a typical period: a rare bulk order moves it little, so
    the sum over codes is lower than mean sales. Days get the weekday's share
    of all units. Without dated lines there is no forecast.
    """
    daily, first_day, last_day = _stored_daily_units(clean)
    if last_day is None:
        return daily.select("stockcode", "day", F.lit(0.0).alias("forecast_units"))
    return _typical_demand(daily, first_day, last_day, horizon_days, memory_weeks)


def demand_backtest(clean: DataFrame, horizon_days: int = 28, memory_weeks: float = DEMAND_MEMORY_WEEKS) -> DataFrame:
    """Hold back the last ``horizon_days`` and compare forecast and actual units per stock code.

    The forecast sees only days before the cutoff. Per stock code with lines
    before it: the forecast total, the actual total over the held-back days
    (0 when none sold), and a naive total that repeats the units of the
    ``horizon_days`` before the cutoff.
    """
    daily, first_day, last_day = _stored_daily_units(clean)
    if last_day is None:
        return daily.select("stockcode", F.lit(0.0).alias("forecast_units"), F.col("units").alias("actual_units"),
                            F.col("units").alias("naive_units"))
    cutoff = last_day - dt.timedelta(days=horizon_days)
    forecast = (_typical_demand(daily, first_day, cutoff, horizon_days, memory_weeks)
                .groupBy("stockcode").agg(F.sum("forecast_units").alias("forecast_units")))
    after = F.col("day") > F.lit(cutoff)
    before = (F.col("day") <= F.lit(cutoff)) & (F.col("day") > F.date_sub(F.lit(cutoff), horizon_days))
    totals = daily.groupBy("stockcode").agg(
        F.sum(F.when(after, F.col("units")).otherwise(0)).alias("actual_units"),
        F.sum(F.when(before, F.col("units")).otherwise(0)).alias("naive_units"))
    return forecast.alias("f").join(totals.alias("t"), F.expr("f.stockcode <=> t.stockcode")).select(
        "f.stockcode", "forecast_units", "actual_units", "naive_units")


# ---------------------------------------------------------------- entry points taking (spark, tables)

def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return clean_sales(read_input(spark, tables, "retail_lines"))


def retail_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned, deduplicated invoice lines with parsed times."""
    return _clean(spark, tables)


def retail_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined raw lines, written beside the cleaned table of a run database."""
    database = catalog.run_database(spark, "retail")
    catalog.write_table(quarantine(read_input(spark, tables, "retail_lines")), f"{database}.sales_quarantine")
    return spark.table(f"{database}.sales_quarantine")


def retail_reports_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clean once, publish the five seller reports as ORC, return their rows."""
    database = catalog.run_database(spark, "retail")
    return reports_job(spark, read_input(spark, tables, "retail_lines"), database)


def retail_invoice_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, units, value, time and cancellation flag per invoice."""
    return invoice_totals(_clean(spark, tables))


def retail_monthly_country_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly revenue, invoices and units per country."""
    return monthly_country_revenue(_clean(spark, tables))


def retail_customer_rfm(spark: SparkSession, tables: str) -> DataFrame:
    """Recency, frequency and monetary value per known customer."""
    return customer_rfm(_clean(spark, tables))


def retail_returns_by_stock(spark: SparkSession, tables: str) -> DataFrame:
    """Units returned per stock code through cancellations."""
    return returns_by_stock(_clean(spark, tables))


def retail_top_items_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """The three best-selling descriptions in each country."""
    return top_items_per_country(_clean(spark, tables))


def retail_description_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Stock codes sold under several cleaned descriptions."""
    return description_variants(_clean(spark, tables))


def retail_stock_daily_units(spark: SparkSession, tables: str) -> DataFrame:
    """Units and lines per stock code and day."""
    return stock_daily_units(_clean(spark, tables))


def retail_basket_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Stock-code pairs bought together in at least 20 invoices."""
    return basket_pairs(_clean(spark, tables))


def retail_quantity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Line count and estimated median and 90th percentile quantity per country."""
    return quantity_quantiles(_clean(spark, tables))


def retail_customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    """K-means segments of known customers by recency, frequency and value."""
    return customer_segments(_clean(spark, tables))


def retail_segment_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Size and mean recency, frequency and value of each customer segment."""
    return segment_profile(customer_segments(_clean(spark, tables)))


def retail_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Daily units forecast per stock code for the four weeks after the data."""
    return demand_forecast(_clean(spark, tables))


def retail_demand_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast, actual and naive units per stock code over four held-back weeks."""
    return demand_backtest(_clean(spark, tables))


# ---------------------------------------------------------------- reference SQL (DuckDB, over retail_lines)

RETAIL_CLEAN_SQL = r"""
WITH normalised AS (
  SELECT invoiceno, stockcode,
         regexp_replace(regexp_replace(trim(replace(upper(description), 'ẞ', 'SS'), ' '),
                                       '[ \t\n\v\f\r]+', ' ', 'g'), '[.,]$', '') AS description,
         quantity, invoicedate, unitprice, customerid, country
  FROM retail_lines),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoiceno, stockcode, description, invoicedate, customerid
                               ORDER BY quantity ASC NULLS LAST, unitprice ASC NULLS LAST,
                                        country ASC NULLS LAST) AS rn
  FROM normalised)
SELECT invoiceno, stockcode, description, quantity,
       CASE WHEN regexp_full_match(invoicedate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
            THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M') END AS invoicedate,
       unitprice, customerid, country
FROM ranked WHERE rn = 1
"""

RETAIL_QUARANTINE_SQL = r"""
WITH checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(invoicedate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M') END AS parsed,
         regexp_replace(regexp_replace(trim(replace(upper(description), 'ẞ', 'SS'), ' '),
                                       '[ \t\n\v\f\r]+', ' ', 'g'), '[.,]$', '') AS cleaned
  FROM retail_lines)
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, 'bad_date' AS reason
FROM checked WHERE parsed IS NULL
UNION ALL
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, 'no_description'
FROM checked WHERE coalesce(cleaned, '') = ''
"""

RETAIL_INVOICE_TOTALS_SQL = f"""
WITH clean AS ({RETAIL_CLEAN_SQL})
SELECT invoiceno, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(quantity * unitprice) AS total_value, starts_with(invoiceno, 'C') AS cancelled,
       min(invoicedate) AS invoice_time, min(customerid) AS customerid
FROM clean GROUP BY invoiceno
"""

RETAIL_MONTHLY_COUNTRY_REVENUE_SQL = f"""
WITH clean AS ({RETAIL_CLEAN_SQL})
SELECT CAST(date_trunc('month', invoicedate) AS DATE) AS month_start, country,
       sum(quantity * unitprice) AS revenue, count(DISTINCT invoiceno) AS invoices,
       CAST(sum(quantity) AS BIGINT) AS units
FROM clean WHERE invoicedate IS NOT NULL GROUP BY 1, 2
"""

RETAIL_CUSTOMER_RFM_SQL = f"""
WITH clean AS ({RETAIL_CLEAN_SQL})
SELECT customerid,
       max(CASE WHEN NOT starts_with(invoiceno, 'C') THEN invoicedate END) AS last_purchase,
       count(DISTINCT CASE WHEN NOT starts_with(invoiceno, 'C') THEN invoiceno END) AS invoices,
       sum(quantity * unitprice) AS monetary
FROM clean WHERE customerid IS NOT NULL GROUP BY customerid
"""

RETAIL_RETURNS_BY_STOCK_SQL = f"""
WITH clean AS ({RETAIL_CLEAN_SQL})
SELECT stockcode, CAST(-sum(quantity) AS BIGINT) AS returned_units, count(*) AS return_lines,
       count(DISTINCT invoiceno) AS invoices
FROM clean WHERE starts_with(invoiceno, 'C') GROUP BY stockcode
"""

RETAIL_TOP_ITEMS_PER_COUNTRY_SQL = f"""
WITH clean AS ({RETAIL_CLEAN_SQL}),
sums AS (SELECT country, description, CAST(sum(quantity) AS BIGINT) AS total_quantity
         FROM clean GROUP BY country, description),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_quantity DESC NULLS LAST,
                                                              description ASC NULLS LAST) AS rank FROM sums)
SELECT country, CAST(rank AS INTEGER) AS rank, description, total_quantity FROM ranked WHERE rank <= 3
"""

RETAIL_DESCRIPTION_VARIANTS_SQL = f"""
WITH clean AS ({RETAIL_CLEAN_SQL})
SELECT stockcode, count(DISTINCT description) AS variants, list_sort(list(DISTINCT description)) AS descriptions
FROM clean WHERE description IS NOT NULL GROUP BY stockcode HAVING count(DISTINCT description) >= 2
"""

RETAIL_STOCK_DAILY_UNITS_SQL = f"""
WITH clean AS ({RETAIL_CLEAN_SQL})
SELECT stockcode, CAST(invoicedate AS DATE) AS day, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM clean WHERE invoicedate IS NOT NULL GROUP BY 1, 2
"""

RETAIL_BASKET_PAIRS_SQL = f"""
WITH clean AS ({RETAIL_CLEAN_SQL}),
lines AS (SELECT DISTINCT invoiceno, stockcode FROM clean WHERE NOT starts_with(invoiceno, 'C'))
SELECT a.stockcode AS stock_a, b.stockcode AS stock_b, count(*) AS invoices
FROM lines a JOIN lines b ON a.invoiceno = b.invoiceno AND a.stockcode < b.stockcode
GROUP BY 1, 2 HAVING count(*) >= 20
"""


def _reports_sql() -> str:
    def top(report: str, source: str, key: str, where: str, direction: str) -> str:
        return (f"SELECT * FROM (SELECT '{report}' AS report, CAST({key} AS VARCHAR) AS group_value, "
                f"CAST(sum(quantity) AS BIGINT) AS total_quantity FROM {source} {where} GROUP BY {key} "
                f"ORDER BY total_quantity {direction} NULLS LAST, {key} ASC NULLS LAST LIMIT 1)")

    hot = f"WHERE stockcode = '{HOT_STOCK_CODE}'"
    parts = [
        top("top_item", "clean", "description", "", "DESC"),
        top("top_stock", "clean", "stockcode", "", "DESC"),
        top("peak_day", "(SELECT *, CAST(invoicedate AS DATE) AS day FROM clean)", "day", hot, "DESC"),
        top("top_country", "clean", "country", hot, "DESC"),
        top("lowest_country", "clean", "country", f"WHERE description = '{LOWEST_SALES_DESCRIPTION}'", "ASC"),
    ]
    return f"WITH clean AS ({RETAIL_CLEAN_SQL})\n" + "\nUNION ALL\n".join(parts)


RETAIL_REPORTS_JOB_SQL = _reports_sql()


# ---------------------------------------------------------------- single seller reports

def _report(spark: SparkSession, tables: str, table: str) -> DataFrame:
    return seller_reports(_clean(spark, tables))[table]


def retail_top_item(spark: SparkSession, tables: str) -> DataFrame:
    """The description with the largest total quantity."""
    return _report(spark, tables, "popular_item")


def retail_top_stock(spark: SparkSession, tables: str) -> DataFrame:
    """The stock code with the largest total quantity."""
    return _report(spark, tables, "popular_stock")


def retail_peak_day(spark: SparkSession, tables: str) -> DataFrame:
    """The best day for the hot stock code."""
    return _report(spark, tables, "popular_purchased_date")


def retail_top_country(spark: SparkSession, tables: str) -> DataFrame:
    """The best country for the hot stock code."""
    return _report(spark, tables, "popular_purchased_country")


def retail_lowest_country(spark: SparkSession, tables: str) -> DataFrame:
    """The weakest country among those buying the chosen description."""
    return _report(spark, tables, "lowest_sales")


def _single_report_sql(key: str, where: str, direction: str, source: str = "clean") -> str:
    return (f"WITH clean AS ({RETAIL_CLEAN_SQL}) SELECT {key}, CAST(sum(quantity) AS BIGINT) AS total_quantity "
            f"FROM {source} {where} GROUP BY {key} ORDER BY total_quantity {direction} NULLS LAST, {key} ASC NULLS LAST "
            f"LIMIT 1")


RETAIL_TOP_ITEM_SQL = _single_report_sql("description", "", "DESC")
RETAIL_TOP_STOCK_SQL = _single_report_sql("stockcode", "", "DESC")
RETAIL_PEAK_DAY_SQL = _single_report_sql(
    "day", f"WHERE stockcode = '{HOT_STOCK_CODE}'", "DESC",
    "(SELECT *, CAST(invoicedate AS DATE) AS day FROM clean)")
RETAIL_TOP_COUNTRY_SQL = _single_report_sql("country", f"WHERE stockcode = '{HOT_STOCK_CODE}'", "DESC")
RETAIL_LOWEST_COUNTRY_SQL = _single_report_sql(
    "country", f"WHERE description = '{LOWEST_SALES_DESCRIPTION}'", "ASC")
