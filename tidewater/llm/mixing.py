"""Mixing document sources to target weights.

Documents of a source are dealt into shards and laid end to end there in a
seeded order; the words of a shard form blocks of equal size. Sainte-Laguë
apportionment gives sources whole numbers of blocks: seat after seat goes to
the source with the highest quotient target / (2 * seats + 1). Each shard then
gets its whole share of its source's blocks by the same quotients, and takes a
run of blocks from a seeded start; where the share is larger than the shard,
it takes the whole shard first and the run once more.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import WORD_PATTERN

#: Words in a block.
BLOCK = 64
#: Words in a shard, about.
SHARD = 100_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what is cut off goes to the others by weight."""
    targets = [0.0] * len(sizes)
    free, left = [k for k, size in enumerate(sizes) if size > 0], min(total, most * sum(sizes))
    while free:
        weight = sum(weights[k] for k in free)
        over = [k for k in free if left * weights[k] / weight >= most * sizes[k]]
        for k in over or free:
            targets[k] = most * sizes[k] if over else left * weights[k] / weight
        if not over:
            break
        left -= sum(targets[k] for k in over)
        free = [k for k in free if k not in set(over)]
    return targets


def apportion(votes: list[float], seats: int) -> list[int]:
    """Sainte-Laguë: every seat goes to the highest quotient votes / (2 * seats + 1), ties to the first.

    Nobody's final number is far from its proportional share, so the count
    starts just below the shares instead of at zero.
    """
    total = sum(votes)
    if total <= 0:
        return [0] * len(votes)
    own = [max(0, math.floor(seats * v / total - len(votes) / 2)) for v in votes]
    heap = [(-v / (2 * n + 1), k) for k, (v, n) in enumerate(zip(votes, own, strict=True)) if v > 0]
    heapq.heapify(heap)
    for _ in range(seats - sum(own)):
        _, k = heap[0]
        own[k] += 1
        heapq.heapreplace(heap, (-votes[k] / (2 * own[k] + 1), k))
    return own


def source_plan(sized: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """One row per source: source, source_size, target, blocks and shards.

    The driver holds one row per source, never documents. Weights are dealt to
    the sources by code point, null last, and repeat.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in rows]
    targets = capped_targets(sizes, [weights[k % len(weights)] for k in range(len(rows))], share * sum(sizes))
    blocks = apportion(targets, round(sum(targets) / BLOCK))
    plan = [(r["source"], r["size"], t, b, max(1, math.ceil(r["size"] / SHARD))) for r, t, b in zip(rows, targets, blocks, strict=True)]
    return sized.sparkSession.createDataFrame(plan, "source string, source_size long, target double, blocks long, shards long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...], share: float = 1.5, seed: int = 0,
                doc: str = "doc_id", text: str = "text", source: str = "source",
                carry: list[str] | None = None) -> DataFrame:
    """How many words of every document a weighted mix of its sources takes.

    Returns the input's columns (or those named in ``carry``) in a struct ``row`` and size, source_size,
    target, full (times the whole document is taken), first and last (the
    word span taken once more, end exclusive; equal if none), first2 and last2
    (a second such span, where the run wraps round its shard) and taken. No
    document is taken more than twice. Documents without words are never
    taken. Null sources form one source; repeated rows count each for itself.
    """
    sized = docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(doc).alias("doc"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"))
    plan = source_plan(sized, weights, share)
    dealt = sized.join(F.broadcast(plan) if plan.count() <= 10_000 else plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    order = F.xxhash64(F.lit(seed), "doc", "size")
    dealt = dealt.withColumn("order", order).withColumn("shard", F.expr("pmod(xxhash64(order), shards)"))
    shard = Window.partitionBy("source", "shard")
    along = shard.orderBy("order", "doc", "size")
    placed = dealt.withColumns({
        "end": F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, 0)), "words": F.sum("size").over(shard)})
    # The shard's quota: the number of its quotients words / (2 k + 1) that reach its source's divisor, which is rounding.
    quota = F.floor(F.col("blocks") * F.col("words") / F.col("source_size") + 0.5) * BLOCK
    placed = placed.withColumns({
        "begin": F.col("end") - F.col("size"), "quota": F.least(quota, 2 * F.col("words")),
        "start": F.expr(f"pmod(xxhash64({seed}, source, shard), ceil(words / {BLOCK})) * {BLOCK}")})
    placed = placed.withColumns({"full": F.when(F.col("size") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0),
                                 "run": F.when(F.col("words") > 0, F.col("quota") % F.col("words")).otherwise(0)})

    def within(low: Column, high: Column) -> tuple[Column, Column]:
        first = F.greatest(F.col("begin"), low) - F.col("begin")
        return F.least(first, F.col("size")), F.greatest(F.least(F.col("end"), high) - F.col("begin"), F.least(first, F.col("size")))

    stop = F.col("start") + F.col("run")
    first, last = within(F.col("start"), F.least(stop, F.col("words")))
    first2, last2 = within(F.lit(0), stop - F.col("words"))
    spans = placed.withColumns({"first": first, "last": last, "first2": first2, "last2": last2})
    return spans.select("row", "size", "source_size", "target", "full", "first", "last", "first2", "last2",
                        (F.col("full") * F.col("size") + F.col("last") - F.col("first") + F.col("last2") - F.col("first2")).alias("taken"))


def mixed_documents(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix as documents: a row with its input columns for each time it is taken whole, and one for each span taken.

    A span's text is cut at word starts; nothing else in it changes.
    """
    columns = mixed.schema["row"].dataType.names
    words = F.regexp_extract_all(F.col("row")[text], F.lit(r"[\x20\x09-\x0D]*" + WORD_PATTERN), F.lit(0))

    def span(a: str, b: str) -> Column:
        n = (F.col(b) - F.col(a)).cast("int")
        cut = F.array_join(F.slice(words, F.col(a).cast("int") + 1, n), "")
        return F.when(n == F.col("size"), F.array(F.col("row")[text])).when(n > 0, F.array(cut)).otherwise(F.array().cast("array<string>"))

    whole = F.array_repeat(F.col("row")[text], F.col("full").cast("int"))
    taken = mixed.where("taken > 0").select("row", F.explode(F.concat(whole, span("first", "last"), span("first2", "last2"))).alias("part"))
    return taken.select(*[F.col("part").alias(c) if c == text else F.col("row")[c].alias(c) for c in columns])
