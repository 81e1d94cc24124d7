"""COVID daily statistics: typed load, averages, peaks and per-location reports.

Raw lines arrive with every cell as text, in a fixed column order. The
loader converts each cell by position: counts to bigint (truncating toward
zero), rates to double, the day to a date; junk cells become null. The
reports then run on the typed rows. Repeated and revised lines are kept and
count as ordinary lines everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_count, parse_double, parse_iso_day, week_start
from tidewater.operators.grouping import ascending, best_per_group, descending
from tidewater.plans.reference_sql import sql_count, sql_double, sql_iso_day
from tidewater.schemas import COVID_COLUMNS, COVID_TYPED_DDL
from tidewater.session import read_input
from tidewater.sources import catalog

TEXT_KINDS = {"string"}
# Tables the statistics job publishes as ORC: mean and peak new cases per location.
AVERAGE_TABLE = "average_new_cases"
PEAK_TABLE = "highest_new_cases"


def _convert(raw: str, kind: str):
    if kind == "bigint":
        return parse_count(raw)
    if kind == "double":
        return parse_double(raw)
    if kind == "date":
        return parse_iso_day(raw)
    return F.col(raw)


def type_covid_lines(raw: DataFrame) -> DataFrame:
    """Convert raw text lines to the typed COVID table, mapping columns by position."""
    if len(raw.columns) != len(COVID_COLUMNS):
        raise ValueError(f"expected {len(COVID_COLUMNS)} columns, got {len(raw.columns)}")
    return raw.select(*[
        _convert(src, kind).cast(kind).alias(name)
        for src, (name, kind) in zip(raw.columns, COVID_COLUMNS)
    ])


def bad_cells(raw: DataFrame) -> DataFrame:
    """Cells present in a line but not convertible to their declared type.

    A null, empty or all-space cell is missing, not bad. One row per line and
    failing column: iso_code, location, the raw day text, the column name and
    the untrimmed cell text.
    """
    names = [name for name, _ in COVID_COLUMNS]
    renamed = raw.toDF(*names)
    checks = [
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"),
                 (F.trim(F.col(name)) != "").alias("present"),
                 _convert(name, kind).isNull().alias("failed"))
        for name, kind in COVID_COLUMNS if kind not in TEXT_KINDS
    ]
    cells = renamed.select("iso_code", "location", F.col("date").alias("day"),
                           F.explode(F.filter(F.array(*checks), lambda c: c["present"] & c["failed"])).alias("cell"))
    return cells.select("iso_code", "location", "day", "cell.column_name", "cell.value")


def average_new_cases(typed: DataFrame) -> DataFrame:
    """Mean of the non-null new_cases per location (null when all are null)."""
    return typed.groupBy("location").agg(F.avg("new_cases").alias("avg_new_cases"))


PEAK_COLUMNS = ["location", "date", "new_cases", "new_deaths", "total_deaths"]


def peak_new_cases(typed: DataFrame) -> DataFrame:
    """Per location, the line with the most new cases.

    Ties go to the earliest date, then the fewest new deaths, then total
    deaths, nulls last. Locations whose counts are all null have no row.
    """
    reported = typed.where(F.col("new_cases").isNotNull()).select(*PEAK_COLUMNS)
    order = descending("new_cases") + ascending("date", "new_deaths", "total_deaths")
    return best_per_group(reported, ["location"], order)


def preview_peaks(peaks: DataFrame, n: int = 20) -> DataFrame:
    """The n peak rows with the smallest locations, in location order."""
    return peaks.orderBy(F.col("location").asc_nulls_last()).limit(n)


def location_summary(typed: DataFrame) -> DataFrame:
    """Per location: reporting span, line count, total new cases and latest death toll."""
    return typed.groupBy("location").agg(
        F.min("iso_code").alias("iso_code"),
        F.count(F.lit(1)).alias("lines"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.sum("new_cases").alias("total_new_cases"),
        F.max("total_deaths").alias("max_total_deaths"),
    )


def continent_daily_cases(typed: DataFrame) -> DataFrame:
    """Daily new cases and reporting locations per continent; aggregate rows left out."""
    rows = typed.where(F.col("continent").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("continent", F.col("date").alias("day")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.count_distinct("location").alias("locations"),
    )


def weekly_new_cases(typed: DataFrame) -> DataFrame:
    """Weekly new cases per location; weeks start on Monday."""
    rows = typed.where(F.col("date").isNotNull())
    return rows.groupBy("location", week_start("date").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.count("new_cases").alias("days_reported"),
    )


def rolling_7day_average(typed: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day mean of new cases per location and reported day.

    Lines are first summed per location and day, so the window runs over at
    most one row per calendar day of a location's reporting span.
    """
    daily = (typed.where(F.col("date").isNotNull())
             .groupBy("location", F.col("date").alias("day"))
             .agg(F.sum("new_cases").alias("_sum"), F.count("new_cases").alias("_n")))
    w = (Window.partitionBy("location").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    total, n = F.sum("_sum").over(w), F.sum("_n").over(w)
    return daily.select("location", "day", F.when(n > 0, total / n).alias("avg_7d"))


def case_fatality(typed: DataFrame) -> DataFrame:
    """Deaths per case per location over lines reporting both counts."""
    rows = typed.where(F.col("new_cases").isNotNull() & F.col("new_deaths").isNotNull())
    agg = rows.groupBy("location").agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))
    return agg.withColumn("fatality", F.when(F.col("cases") > 0, F.col("deaths") / F.col("cases")))


def revisions(raw: DataFrame) -> DataFrame:
    """Location-days reported more than once with differing contents (raw text).

    Identical lines are first counted together, so each location-day then
    holds one row per distinct version.
    """
    names = [name for name, _ in COVID_COLUMNS]
    versions = raw.toDF(*names).groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = versions.groupBy("location", F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("lines"))
    return per_day.where(F.col("versions") > 1)


def _daily_cases(typed: DataFrame) -> DataFrame:
    return (typed.where(F.col("date").isNotNull() & F.col("new_cases").isNotNull())
            .groupBy("location", F.col("date").alias("day"))
            .agg(F.sum("new_cases").alias("cases")))


def _fit_trend(daily: DataFrame, anchors: DataFrame, memory_days: float) -> DataFrame:
    """Weighted least-squares line through each location's daily totals up to its anchor day.

    ``anchors`` holds (location, anchor); t counts days from the anchor. A
    day's weight fades by a factor e every ``memory_days``. Locations with a
    single point get a flat line at its value.
    """
    t = F.datediff("day", "anchor").cast("double")
    points = (daily.join(anchors, "location").where(F.col("day") <= F.col("anchor"))
              .select("location", "anchor", "cases", t.alias("t"), F.exp(t / F.lit(float(memory_days))).alias("w")))
    w, x, y = F.col("w"), F.col("t"), F.col("cases")
    sums = points.groupBy("location", "anchor").agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * y).alias("wy"), F.sum(w * x * x).alias("wxx"),
        F.sum(w * x * y).alias("wxy"), F.count(F.lit(1)).alias("points"), F.avg("cases").alias("mean"))
    spread = F.col("wxx") / F.col("w") - F.pow(F.col("wx") / F.col("w"), 2)
    slope = F.when((F.col("points") > 1) & (spread > 1e-9), (
        F.col("wxy") / F.col("w") - F.col("wx") / F.col("w") * F.col("wy") / F.col("w")) / spread)
    return sums.withColumn("slope", slope).select(
        "location", "anchor", "slope", ((F.col("wy") - F.col("slope") * F.col("wx")) / F.col("w")).alias("intercept"), "mean")


def _trend_at(step: F.Column) -> F.Column:
    level = F.coalesce(F.col("intercept") + F.col("slope") * step, F.col("mean"))
    return F.greatest(level, F.lit(0.0))


# Days over which a report's weight in the trend fades by a factor e; chosen by backtest.
FORECAST_MEMORY_DAYS = 4


def forecast_new_cases(typed: DataFrame, horizon: int = 14, memory_days: float = FORECAST_MEMORY_DAYS) -> DataFrame:
    """Forecast daily new cases per location for the ``horizon`` days after its last report.

    All daily totals of a location are fitted with a least-squares line in
    which recent days weigh most (plain sums, one group per location); day t
    ahead is that line extended, floored at zero.
    """
    daily = _daily_cases(typed)
    anchors = daily.groupBy("location").agg(F.max("day").alias("anchor"))
    fit = _fit_trend(daily, anchors, memory_days)
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return ahead.select(
        "location",
        F.date_add("anchor", F.col("step")).alias("day"),
        F.col("step").alias("days_ahead"),
        _trend_at(F.col("step").cast("double")).alias("forecast_new_cases"),
    )


def forecast_backtest(typed: DataFrame, horizon: int = 14, memory_days: float = FORECAST_MEMORY_DAYS) -> DataFrame:
    """Hold back each location's last ``horizon`` calendar days and score the forecast on them.

    The trend is fitted only on days before the cutoff. Per location: the
    scored days, the forecast's mean absolute error, and that of a naive
    forecast (the mean of the last seven days before the cutoff, 0 if none was
    reported). Every location with reports before its cutoff has a row.
    """
    daily = _daily_cases(typed)
    anchors = daily.groupBy("location").agg(F.date_sub(F.max("day"), horizon).alias("anchor"))
    fit = _fit_trend(daily, anchors, memory_days)
    naive = (daily.join(anchors, "location")
             .where((F.col("day") <= F.col("anchor")) & (F.col("day") > F.date_sub("anchor", 7)))
             .groupBy("location").agg(F.avg("cases").alias("naive")))
    held = daily.join(fit, "location").where(F.col("day") > F.col("anchor")).join(naive, "location", "left")
    step = F.datediff("day", "anchor").cast("double")
    return held.groupBy("location").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(_trend_at(step) - F.col("cases"))).alias("forecast_mae"),
        F.avg(F.abs(F.coalesce("naive", F.lit(0.0)) - F.col("cases"))).alias("naive_mae"),
    )


# ---------------------------------------------------------------- jobs

def load_covid(spark: SparkSession, raw: DataFrame, database: str, table: str = "covid") -> str:
    """Declare the typed COVID table if absent and replace its contents with ``raw``.

    The input is only read, never moved. Returns the qualified table name.
    """
    name = f"{database}.{table}"
    catalog.ensure_database(spark, database)
    catalog.create_table(spark, name, COVID_TYPED_DDL, "orc")
    catalog.load_table(type_covid_lines(raw), name)
    return name


def statistics_job(spark: SparkSession, raw: DataFrame, database: str) -> DataFrame:
    """Load the typed table, publish average and peak tables as ORC, show the peaks."""
    typed_name = load_covid(spark, raw, database)
    typed = spark.table(typed_name)
    catalog.write_table(average_new_cases(typed), f"{database}.{AVERAGE_TABLE}", "orc")
    catalog.write_table(peak_new_cases(typed), f"{database}.{PEAK_TABLE}", "orc")
    peaks = spark.table(f"{database}.{PEAK_TABLE}")
    catalog.preview(peaks, 20, [F.col("location").asc_nulls_last()])
    return peaks


# ---------------------------------------------------------------- entry points taking (spark, tables)

def _typed(spark: SparkSession, tables: str) -> DataFrame:
    return type_covid_lines(read_input(spark, tables, "covid_daily"))


def covid_load(spark: SparkSession, tables: str) -> DataFrame:
    """Typed COVID table loaded into a fresh run database."""
    database = catalog.run_database(spark, "covid")
    return spark.table(load_covid(spark, read_input(spark, tables, "covid_daily"), database))


def covid_load_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Load the typed table and write the unconvertible cells beside it."""
    raw = read_input(spark, tables, "covid_daily")
    database = catalog.run_database(spark, "covid")
    load_covid(spark, raw, database)
    catalog.write_table(bad_cells(raw), f"{database}.covid_quarantine", "parquet")
    return spark.table(f"{database}.covid_quarantine")


def covid_statistics_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load the raw lines into a fresh database, publish average and peak tables as ORC, show the peaks."""
    database = catalog.run_database(spark, "covid")
    return statistics_job(spark, read_input(spark, tables, "covid_daily"), database)


def covid_average_new_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Mean daily new cases per location over all raw lines."""
    return average_new_cases(_typed(spark, tables))


def covid_peak_new_cases(spark: SparkSession, tables: str) -> DataFrame:
    """The peak new-cases line of each location."""
    return peak_new_cases(_typed(spark, tables))


def covid_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first 20 peak rows in location order."""
    return preview_peaks(peak_new_cases(_typed(spark, tables)))


def covid_location_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per location: reporting span, line count, total new cases, latest death toll."""
    return location_summary(_typed(spark, tables))


def covid_continent_daily_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Daily new cases and reporting locations per continent."""
    return continent_daily_cases(_typed(spark, tables))


def covid_weekly_new_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly (Monday-start) new cases per location."""
    return weekly_new_cases(_typed(spark, tables))


def covid_rolling_7day_average(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing seven-day mean of new cases per location and reported day."""
    return rolling_7day_average(_typed(spark, tables))


def covid_case_fatality(spark: SparkSession, tables: str) -> DataFrame:
    """Deaths per case per location."""
    return case_fatality(_typed(spark, tables))


def covid_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Location-days reported more than once with differing contents."""
    return revisions(read_input(spark, tables, "covid_daily"))


def covid_case_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Fourteen-day new-case forecast per location."""
    return forecast_new_cases(_typed(spark, tables))


def covid_forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast error on each location's last fourteen held-back days, next to a naive forecast."""
    return forecast_backtest(_typed(spark, tables))


# ---------------------------------------------------------------- reference SQL (DuckDB, over covid_daily)

def _typed_select() -> str:
    parts = []
    for name, kind in COVID_COLUMNS:
        if kind == "bigint":
            parts.append(f"{sql_count(name)} AS {name}")
        elif kind == "double":
            parts.append(f"{sql_double(name)} AS {name}")
        elif kind == "date":
            parts.append(f"{sql_iso_day(name)} AS {name}")
        else:
            parts.append(name)
    return "SELECT " + ", ".join(parts) + " FROM covid_daily"


COVID_TYPED_SQL = _typed_select()

COVID_AVERAGE_NEW_CASES_SQL = f"""
WITH typed AS ({COVID_TYPED_SQL})
SELECT location, avg(new_cases) AS avg_new_cases FROM typed GROUP BY location
"""

COVID_PEAK_NEW_CASES_SQL = f"""
WITH typed AS ({COVID_TYPED_SQL})
SELECT location, date, new_cases, new_deaths, total_deaths FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY new_cases DESC NULLS LAST, date ASC NULLS LAST,
                               new_deaths ASC NULLS LAST, total_deaths ASC NULLS LAST) AS rn
  FROM typed WHERE new_cases IS NOT NULL) WHERE rn = 1
"""

COVID_PREVIEW_SQL = f"""
SELECT * FROM ({COVID_PEAK_NEW_CASES_SQL}) ORDER BY location LIMIT 20
"""

COVID_LOCATION_SUMMARY_SQL = f"""
WITH typed AS ({COVID_TYPED_SQL})
SELECT location, min(iso_code) AS iso_code, count(*) AS lines, min(date) AS first_day, max(date) AS last_day,
       CAST(sum(new_cases) AS BIGINT) AS total_new_cases, max(total_deaths) AS max_total_deaths
FROM typed GROUP BY location
"""

COVID_CONTINENT_DAILY_CASES_SQL = f"""
WITH typed AS ({COVID_TYPED_SQL})
SELECT continent, date AS day, CAST(sum(new_cases) AS BIGINT) AS new_cases, count(DISTINCT location) AS locations
FROM typed WHERE continent IS NOT NULL AND date IS NOT NULL GROUP BY continent, date
"""

COVID_WEEKLY_NEW_CASES_SQL = f"""
WITH typed AS ({COVID_TYPED_SQL})
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       count(new_cases) AS days_reported
FROM typed WHERE date IS NOT NULL GROUP BY 1, 2
"""

COVID_ROLLING_7DAY_AVERAGE_SQL = f"""
WITH typed AS ({COVID_TYPED_SQL}),
daily AS (SELECT location, date AS day, sum(new_cases) AS s, count(new_cases) AS n
          FROM typed WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT location, day,
       CASE WHEN sum(n) OVER w > 0 THEN CAST(sum(s) OVER w AS DOUBLE) / sum(n) OVER w END AS avg_7d
FROM daily
WINDOW w AS (PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

COVID_CASE_FATALITY_SQL = f"""
WITH typed AS ({COVID_TYPED_SQL})
SELECT location, CAST(sum(new_cases) AS BIGINT) AS cases, CAST(sum(new_deaths) AS BIGINT) AS deaths,
       CASE WHEN sum(new_cases) > 0 THEN CAST(sum(new_deaths) AS DOUBLE) / sum(new_cases) END AS fatality
FROM typed WHERE new_cases IS NOT NULL AND new_deaths IS NOT NULL GROUP BY location
"""

COVID_REVISIONS_SQL = f"""
WITH versions AS (
  SELECT location, date, count(*) AS copies FROM covid_daily
  GROUP BY {", ".join(name for name, _ in COVID_COLUMNS)})
SELECT location, date AS day, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS lines
FROM versions GROUP BY location, date HAVING count(*) > 1
"""


def _quarantine_sql() -> str:
    convert = {"bigint": sql_count, "double": sql_double, "date": sql_iso_day}
    branches = [
        f"SELECT iso_code, location, date AS day, '{name}' AS column_name, {name} AS value FROM covid_daily "
        f"WHERE {name} IS NOT NULL AND trim({name}, ' ') <> '' AND {convert[kind](name)} IS NULL"
        for name, kind in COVID_COLUMNS if kind not in TEXT_KINDS
    ]
    return "\nUNION ALL\n".join(branches)


COVID_LOAD_QUARANTINE_SQL = _quarantine_sql()
