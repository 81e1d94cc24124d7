"""Which known customers will buy again soon, learned from how customers behaved before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.retail import clean_sales
from tidewater.session import checkpointed, read_input

CUTOFF = dt.datetime(2022, 10, 1, tzinfo=dt.timezone.utc)
HORIZON_DAYS = 90
#: Earlier days on which the model looks at all customers known by then, one horizon apart.
PAST_VIEWS = 4
TRAITS = ["since_last", "since_first", "orders", "recent_orders", "overdue"]


def _views(clean: DataFrame, days: list[dt.datetime], horizon: int) -> DataFrame:
    """Each customer as known on each day: traits from earlier purchases, and whether they buy within the horizon."""
    sold = ~F.col("invoiceno").startswith("C") & F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull()
    orders = clean.where(sold).groupBy("customerid", "invoiceno", "invoicedate").agg(F.count(F.lit(1)).alias("lines"))
    seen = orders.select("customerid", F.unix_seconds("invoicedate").alias("at"), F.explode(F.array(*(F.lit(int(d.timestamp())) for d in days))).alias("day"))
    age = (F.col("day") - F.col("at")) / 86400
    known = seen.withColumn("age", age).where(F.col("age") > -horizon).groupBy("day", "customerid").agg(
        F.coalesce(F.bool_or(F.col("age") <= 0), F.lit(False)).alias("bought"),
        F.min(F.when(F.col("age") > 0, F.col("age"))).alias("last"),
        F.max(F.when(F.col("age") > 0, F.col("age"))).alias("first"),
        F.count(F.when(F.col("age") > 0, 1)).alias("n"),
        F.count(F.when((F.col("age") > 0) & (F.col("age") <= horizon), 1)).alias("recent"))
    usual_gap = (F.col("first") - F.col("last") + horizon) / F.col("n")
    return known.where("n > 0").select(
        "day", "customerid", "bought", F.log1p("last").alias("since_last"), F.log1p("first").alias("since_first"),
        F.log1p("n").alias("orders"), F.log1p("recent").alias("recent_orders"), F.log1p(F.col("last") / usual_gap).alias("overdue"))


def repurchase_chances(clean: DataFrame, cutoff: dt.datetime = CUTOFF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per customer known at the cutoff: whether they buy within the horizon, and the chance predicted for it.

    The model is a logistic regression over customers as they were known on
    earlier days, whose horizons end by the cutoff, so nothing later is
    learned from. Without any such customer everyone's chance is a half.
    """
    past = [cutoff - dt.timedelta(days=horizon * k) for k in range(1, PAST_VIEWS + 1)]
    views = checkpointed(VectorAssembler(inputCols=TRAITS, outputCol="traits").transform(_views(clean, [cutoff, *past], horizon)))
    now = F.col("day") == int(cutoff.timestamp())
    train = views.where(~now).select("traits", F.col("bought").cast("double").alias("label"))
    if train.limit(1).count() == 0:
        return views.where(now).select("customerid", "bought", F.lit(0.5).alias("probability"))
    model = LogisticRegression(featuresCol="traits", regParam=0.01, maxIter=50).fit(train)
    scored = model.transform(views.where(now))
    # A model that has only seen one outcome may have a single class.
    return scored.select("customerid", "bought", F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0)).alias("probability"))


def retail_repurchase_model(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that each known customer buys again within 90 days of the cutoff."""
    return repurchase_chances(clean_sales(read_input(spark, tables, "retail_lines")))
