"""Grouping, deduplication and ranking operators.

All of them are declarative DataFrame plans, so Spark does partial
aggregation before every shuffle. Ranking filters of the form
``row_number() <= k`` plan as a partial ``WindowGroupLimit`` ahead of the
exchange, so even a key holding a large share of the rows sends at most k
rows per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import tokenize

Cols = Sequence[str | Column]


def _cols(cols: Cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ascending(*cols: str | Column) -> list[Column]:
    """Sort expressions: ascending, nulls last."""
    return [c.asc_nulls_last() for c in _cols(cols)]


def descending(*cols: str | Column) -> list[Column]:
    """Sort expressions: descending, nulls last."""
    return [c.desc_nulls_last() for c in _cols(cols)]


def group_avg(df: DataFrame, keys: Cols, value: str, alias: str) -> DataFrame:
    """Mean of a column per key, ignoring nulls; an all-null group gives null."""
    return df.groupBy(*keys).agg(F.avg(value).alias(alias))


def group_sum(df: DataFrame, keys: Cols, value: str, alias: str) -> DataFrame:
    """Sum per key; nulls in the keys form a group of their own."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias))


def group_count(df: DataFrame, keys: Cols, alias: str = "count") -> DataFrame:
    """Row count per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def rank_within(df: DataFrame, keys: Cols, order: Sequence[Column], limit: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..limit inside each key group by ``order`` (ties broken by ``order`` only)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= limit)


def best_per_group(df: DataFrame, keys: Cols, order: Sequence[Column]) -> DataFrame:
    """The whole row that ranks first in each key group."""
    return rank_within(df, keys, order, 1, "_rank").drop("_rank")


def dedupe(df: DataFrame, keys: Cols, order: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per key; null keys compare equal.

    With ``order`` the survivor is the first row in that order; without it the
    survivor is any one row (use this only when the rows of a key agree on the
    columns that matter).
    """
    if order is None:
        return df.dropDuplicates([c if isinstance(c, str) else str(c) for c in keys])
    return best_per_group(df, keys, order)


def top_groups(df: DataFrame, keys: Cols, metric: Column, alias: str, k: int = 1,
               largest: bool = True) -> DataFrame:
    """The k groups with the largest (or smallest) aggregate.

    Ties go to the smaller key; null aggregates and null keys sort last.
    ``orderBy`` next to ``limit`` plans as a top-k, not a full sort.
    """
    agg = df.groupBy(*keys).agg(metric.alias(alias))
    first = descending(alias) if largest else ascending(alias)
    return agg.orderBy(*first, *ascending(*keys)).limit(k)


def word_count(df: DataFrame, text: str | Column, word: str = "word", count: str = "count") -> DataFrame:
    """Occurrences of each whitespace-separated word; case and punctuation kept."""
    words = df.select(F.explode(tokenize(text)).alias(word))
    return words.groupBy(word).agg(F.count(F.lit(1)).alias(count))


def count_matches(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  alias: str = "total") -> DataFrame:
    """Every left row with the number of right rows whose key equals its key.

    Left rows without a match get 0; null keys never match. The right side is
    aggregated to one row per key before the join, which also takes a hot key
    off the join's critical path.
    """
    counts = (right.where(F.col(right_key).isNotNull())
              .groupBy(F.col(right_key).alias("_match_key"))
              .agg(F.count(F.lit(1)).alias("_matches")))
    joined = left.join(counts, left[left_key] == counts["_match_key"], "left")
    return joined.select(*[left[c] for c in left.columns],
                         F.coalesce(F.col("_matches"), F.lit(0)).alias(alias))


def latest_per_key(df: DataFrame, keys: Cols, version: str) -> DataFrame:
    """The row with the largest ``version`` per key (e.g. the newest batch's value)."""
    return best_per_group(df, keys, descending(version)).drop(version)


def explode_pairs(df: DataFrame, items: str | Column, keep: Cols = (), a: str = "a", b: str = "b") -> DataFrame:
    """Rows (keep..., a, b): every unordered pair a < b of the distinct non-null strings in one row's array.

    The pairs are those of a single row, so their number depends only on that
    row's array length, never on how many rows share a key. Two plain
    generators (position, then the tail after it) keep the work in generated
    code.
    """
    item_col = F.col(items) if isinstance(items, str) else items
    uniq = F.array_sort(F.array_distinct(F.filter(item_col, lambda x: x.isNotNull())))
    firsts = df.select(*keep, uniq.alias("_items")).select(
        *keep, "_items", F.posexplode("_items").alias("_pos", a))
    return firsts.select(*keep, a, F.explode(F.slice("_items", F.col("_pos") + 2, F.size("_items"))).alias(b))
