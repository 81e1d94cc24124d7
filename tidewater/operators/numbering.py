"""Consecutive numbers for the rows of a sorted table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpointed


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with the place of every row in ``order``, from 0.

    Rows are range-partitioned and counted within their partition; a
    partition's first number is the sum of the sizes before it. Give an order
    without ties where the numbers should be the same in every run.
    """
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({"_part": F.spark_partition_id(), "_place": within}))
    # One row per partition.
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return placed.join(starts, "_part").withColumn(name, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start", "_size")
