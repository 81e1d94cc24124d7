"""Chances of buying again: what counts as bought, how good the chances are, and that nothing later is learned from."""

from __future__ import annotations

from pyspark.sql import functions as F

from expected_sql import rows_of_frame, rows_of_sql
from tidewater.plans import repurchase
from tidewater.plans.retail import RETAIL_CLEAN_SQL, clean_sales

BOUGHT_SQL = f"""
SELECT customerid, bool_or(invoicedate >= TIMESTAMP '2022-10-01' AND invoicedate < TIMESTAMP '2022-10-01' + INTERVAL 90 DAY) AS bought
FROM ({RETAIL_CLEAN_SQL}) WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL AND NOT starts_with(invoiceno, 'C')
GROUP BY customerid HAVING min(invoicedate) < TIMESTAMP '2022-10-01'
"""


def test_chances_beat_the_common_share(spark, tables):
    clean = clean_sales(spark.read.parquet(f"{tables}/retail_lines.parquet")).cache()
    chances = repurchase.repurchase_chances(clean).cache()
    assert rows_of_frame(chances.select("customerid", "bought")) == rows_of_sql(tables, BOUGHT_SQL)
    rows = chances.collect()
    share = sum(r.bought for r in rows) / len(rows)
    assert sum((r.probability - r.bought) ** 2 for r in rows) <= 0.9 * sum((share - r.bought) ** 2 for r in rows)
    known = repurchase.repurchase_chances(clean.where(F.col("invoicedate") < F.lit(repurchase.CUTOFF)))
    assert rows_of_frame(known.select("customerid", F.round("probability", 6))) == rows_of_frame(chances.select("customerid", F.round("probability", 6)))
    assert not known.where("bought").count()


def test_no_lines_and_no_past(spark, tables):
    clean = clean_sales(spark.read.parquet(f"{tables}/retail_lines.parquet"))
    assert repurchase.repurchase_chances(clean.limit(0)).count() == 0
    # Customers who are all new have nothing to learn from.
    late = clean.where(F.col("invoicedate") > F.lit(repurchase.CUTOFF) - F.expr("INTERVAL 20 DAYS"))
    assert {r.probability for r in repurchase.repurchase_chances(late).collect()} == {0.5}
