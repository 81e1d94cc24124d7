"""Which traits of a country go along with more COVID deaths per head."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.covid import COVID_TYPED_SQL, type_covid_lines
from tidewater.session import read_input

DEATHS = "total_deaths_per_million"
FACTORS = (
    "population_density", "median_age", "aged_65_older", "aged_70_older", "gdp_per_capita", "extreme_poverty", "cardiovasc_death_rate",
    "diabetes_prevalence", "female_smokers", "male_smokers", "handwashing_facilities", "hospital_beds_per_thousand", "life_expectancy",
)


def mortality_factors(typed: DataFrame) -> DataFrame:
    """Spearman's rank correlation of every factor with deaths per million, over the locations that report both.

    A location counts with the largest value of each column; aggregate rows
    without a continent are left out. The ranking runs per factor over one row
    per location, however many lines there are.
    """
    places = typed.where(F.col("continent").isNotNull()).groupBy("location").agg(*(F.max(c).alias(c) for c in (DEATHS, *FACTORS)))
    pairs = places.unpivot(["location", DEATHS], list(FACTORS), "factor", "value").where(F.col(DEATHS).isNotNull() & F.col("value").isNotNull())

    def mean_rank(column: str) -> F.Column:
        # Equal values share the mean of the places they take.
        equal = F.count(F.lit(1)).over(Window.partitionBy("factor", column))
        return F.rank().over(Window.partitionBy("factor").orderBy(column)) + (equal - 1) / 2

    ranks = pairs.select("factor", mean_rank("value").alias("x"), mean_rank(DEATHS).alias("y"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return ranks.groupBy("factor").agg(F.count(F.lit(1)).alias("locations"), F.when(varies, F.corr("x", "y")).alias("correlation"))


def covid_mortality_factors(spark: SparkSession, tables: str) -> DataFrame:
    """How age, wealth, health and care of a country's people relate to its COVID deaths."""
    return mortality_factors(type_covid_lines(read_input(spark, tables, "covid_daily")))


# ---------------------------------------------------------------- reference SQL (DuckDB, over covid_daily)

COVID_MORTALITY_FACTORS_SQL = f"""
WITH places AS (
  SELECT location, {", ".join(f"max({c}) AS {c}" for c in (DEATHS, *FACTORS))}
  FROM ({COVID_TYPED_SQL}) WHERE continent IS NOT NULL GROUP BY location),
pairs AS ({" UNION ALL ".join(f"SELECT '{c}' AS factor, {c} AS v, {DEATHS} AS d FROM places WHERE {c} IS NOT NULL AND {DEATHS} IS NOT NULL" for c in FACTORS)}),
ranks AS (
  SELECT factor, (SELECT count(*) FILTER (o.v < p.v) + (count(*) FILTER (o.v = p.v) + 1) / 2 FROM pairs o WHERE o.factor = p.factor) AS x,
         (SELECT count(*) FILTER (o.d < p.d) + (count(*) FILTER (o.d = p.d) + 1) / 2 FROM pairs o WHERE o.factor = p.factor) AS y
  FROM pairs p)
SELECT factor, count(*) AS locations, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM ranks GROUP BY factor
"""
