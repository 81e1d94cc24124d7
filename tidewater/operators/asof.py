"""As-of join with a size condition: for each event the latest earlier one that is large enough.

An ordinary as-of join looks back along time only. Here candidates must also
reach a size, which a single window can't decide. Sizes are therefore laid
out as a binary tree: a candidate stands in one range per bit, and all sizes
above a limit are covered by at most one range per bit. Within a range every
candidate is large enough, so the latest one wins, and the best of an event's
ranges is its match. The work grows with rows times bits, never with pairs.

Long histories of one key are cut by day: a window looks back within the day,
another over one row per day, so no task sorts all rows of a busy key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranges(size: Column, bits: int) -> Column:
    """The ranges that hold ``size``, as bit * 2**57 + size's remaining leading bits."""
    return F.array(*[F.shiftright(size, k) + F.lit(k << 57) for k in range(bits)])


def _ranges_from(least: Column, bits: int) -> Column:
    """Ranges that together hold every size of at least ``least`` and none below it."""
    below = least - 1
    parts = [F.when(F.shiftright(below, k) % 2 == 0, F.shiftright(below, k) + F.lit((k << 57) + 1)) for k in range(bits)]
    return F.filter(F.array(*parts), lambda part: part.isNotNull())


def latest_large_enough(events: DataFrame, candidates: DataFrame, *, keys: list[str], time: str, least: str, size: str,
                        pick: str, bits: int = 32) -> DataFrame:
    """Every event with the latest candidate of its keys that isn't later and is at least as large as it asks.

    ``least`` is what an event asks for, ``size`` what a candidate has, both
    whole numbers from 1 to below 2**bits. Among candidates of the same time
    the smallest ``pick`` wins. Adds match_time and match_pick, null without a
    match; events with a null key or time have none. Equal events stay apart.
    """
    numbered = events.withColumn("_event", F.struct(*events.columns))
    # Equal events share their match, so they travel once.
    asked = numbered.groupBy("_event").agg(F.count(F.lit(1)).alias("_copies")).select("_event", "_copies", *[F.col(f"_event.{c}").alias(c) for c in [*keys, time, least]])
    wanted = asked.where(F.col(time).isNotNull()).select(
        *keys, F.col(time).alias("_at"), F.explode(_ranges_from(F.col(least), bits)).alias("_range"), "_event")
    useful = candidates.join(asked.select(*keys).distinct(), keys, "left_semi").where(F.col(time).isNotNull())
    # Of candidates alike in keys, time and size only the smallest pick can win.
    offered = (useful.groupBy(*keys, F.col(time).alias("_at"), F.col(size).alias("_size")).agg(F.min(pick).alias("_pick"))
               .select(*keys, "_at", "_pick", F.explode(_ranges(F.col("_size"), bits)).alias("_range"))
               .groupBy(*keys, "_range", "_at").agg(F.min("_pick").alias("_pick")))
    day = F.floor(F.unix_micros("_at") / F.lit(86_400_000_000)).alias("_day")
    none = F.lit(None)
    kind = events.schema
    rows = offered.select(*keys, "_range", day, "_at", F.struct(F.col("_at").alias("at"), F.col("_pick").alias("pick")).alias("_offer"), none.cast(kind).alias("_event")).union(
        wanted.select(*keys, "_range", day, "_at", none.cast(f"struct<at:timestamp,pick:{candidates.schema[pick].dataType.simpleString()}>"), "_event"))
    group = [*keys, "_range"]
    # Offers come before requests of the same time.
    within = Window.partitionBy(*group, "_day").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_same_day", F.last("_offer", ignorenulls=True).over(within)).where(F.col("_event").isNotNull())
    # Per day its last offer; a day's requests take the newest one of the days before.
    days = rows.groupBy(*group, "_day").agg(F.max_by("_offer", F.when(F.col("_offer").isNotNull(), F.col("_at"))).alias("_last"))
    before = Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.withColumn("_earlier", F.last("_last", ignorenulls=True).over(before)).where(F.col("_earlier").isNotNull()).drop("_last")
    matched = found.join(earlier, [*group, "_day"], "left").select("_event", F.coalesce("_same_day", "_earlier").alias("_match"))
    latest = matched.where(F.col("_match").isNotNull()).groupBy("_event").agg(
        F.min_by("_match", F.struct(-F.unix_micros("_match.at"), F.col("_match.pick"))).alias("_match"))
    joined = asked.select("_event", "_copies").alias("a").join(latest.alias("b"), F.expr("a._event <=> b._event"), "left")
    copies = joined.select("a._event", "_match", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return copies.select("_event.*", F.col("_match.at").alias("match_time"), F.col("_match.pick").alias("match_pick"))
