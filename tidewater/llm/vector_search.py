"""Exact search for the largest inner products, without comparing everything in full.

Vectors are dealt by descending length into slots. Queries first meet the slot
of the longest vectors, which gives each of them a score to beat. After that a
query skips every slot whose longest vector is too short to beat it. Within a
slot both sides are rotated to the main axes of the data (a singular value
decomposition), so that a few leading dimensions hold most of a product; the
Cauchy-Schwarz inequality bounds what the others can add. Only pairs that may
still reach the top are multiplied in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import scratch_path

#: Vectors in a slot, about, and queries in a group.
SLOT = 16_384
GROUP = 8_192
#: Queries and vectors that are compared at once.
STEP = 256
BLOCK = 4_096

STORED = "vec_id long, place long, length double, components binary"


def _whole_numbers(scale: int, dims: int):
    """Arrow task: components as floor(scale * x) in 64-bit integers, missing trailing dimensions as 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding").cast(pa.list_(pa.float64()))
            sizes = lists.value_lengths().to_numpy()
            out = np.zeros((len(lists), dims), np.int64)
            rows = np.repeat(np.arange(len(lists)), sizes)
            places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            out[rows, places] = np.floor(scale * lists.flatten().to_numpy())
            length = np.sqrt((out.astype(float) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(length), pa.array([x.tobytes() for x in out], pa.binary())], names=["vec_id", "length", "components"])
    return run


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, dims)


def _axes(stored: DataFrame, dims: int) -> np.ndarray:
    """The data's main axes, strongest first: eigenvectors of the summed outer products."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            x = _matrix(batch.column("components"), dims).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(dims)), pa.array(list(total))], names=["axis", "part"])

    def total(table: pa.Table) -> pa.Table:
        return pa.table({"axis": table["axis"][:1], "part": [np.sum(table["part"].to_pylist(), axis=0)]})

    schema = "axis long, part array<double>"
    rows = stored.mapInArrow(partial, schema).groupBy("axis").applyInArrow(total, schema).collect()
    _, axes = np.linalg.eigh(np.array([r["part"] for r in sorted(rows)]))
    return np.ascontiguousarray(axes[:, ::-1])


def _search(k: int, dims: int, axes: np.ndarray):
    """Cogrouped task: one group of queries against one slot; each query's k best there that can beat its score so far."""
    lead = max(1, dims // 4)

    def rotated(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = x @ axes
        return turned[:, :lead], np.sqrt((turned[:, lead:] ** 2).sum(1))

    def run(queries: pa.Table, slot: pa.Table) -> pa.Table:
        slot = slot.sort_by([("length", "descending"), ("vec_id", "ascending")])
        ids, places, own = (slot[c].to_numpy() for c in ("vec_id", "place", "length"))
        exact = _matrix(slot["components"], dims)
        whole = exact.astype(float)
        part, rest = rotated(whole)
        q_exact = _matrix(queries["components"], dims)
        out: list[tuple[int, int, int, int]] = []
        for a in range(0, len(q_exact), STEP):
            rows = queries.slice(a, STEP)
            q_int, q_place, length = q_exact[a:a + STEP], rows["place"].to_numpy(), rows["length"].to_numpy()
            q = q_int.astype(float)
            q_part, q_rest = rotated(q)
            beat = np.array([-math.inf if x is None else x for x in rows["beat"].to_pylist()], float)
            best: list[list[tuple[int, int]]] = [[] for _ in q]
            for b in range(0, len(ids), BLOCK):
                live = np.flatnonzero(length * own[b] * (1 + 1e-9) + 1 >= beat)
                if not len(live):
                    break
                block = slice(b, b + BLOCK)
                # One unit and a billionth of the lengths' product cover rounding in the rotated sums.
                slack = 1 + 1e-9 * length[live, None] * own[b]
                may = q_part[live] @ part[block].T + q_rest[live, None] * rest[block] + slack >= beat[live, None]
                may &= places[block] != q_place[live, None]
                columns = np.flatnonzero(may.any(0))
                if not len(columns):
                    continue
                if own[b] * length.max() < 2**52:
                    scores = (q[live] @ whole[block][columns].T).astype(np.int64)
                else:
                    scores = q_int[live] @ exact[block][columns].T
                names = ids[block][columns]
                for i, row in enumerate(live):
                    hit = np.flatnonzero(may[i, columns])
                    if len(hit) > k:
                        least = np.partition(scores[i, hit], -k)[-k]
                        above, ties = hit[scores[i, hit] > least], hit[scores[i, hit] == least]
                        if len(ties) > k:
                            ties = ties[np.argpartition(names[ties], k)[:k]]
                        hit = np.append(above, ties)
                    best[row] = sorted(best[row] + [(-int(scores[i, h]), int(names[h])) for h in hit])[:k]
                    if len(best[row]) == k:
                        beat[row] = max(beat[row], -best[row][-1][0])
            for name, place, found in zip(rows["vec_id"].to_pylist(), q_place.tolist(), best, strict=True):
                out += [(name, place, vec, -score) for score, vec in found]
        columns = list(zip(*out, strict=True)) or [[]] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "place", "vec_id", "score"), columns, strict=True)})
    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The k best partners of every query among all other rows: query_id, rank (from 1), vec_id, score.

    Components count as floor(scale * x); ties go to the smaller vec_id.
    Vectors that are null or hold a null or non-finite component take no part.
    Shorter vectors count as if filled with zeros. A repeated row is a row of
    its own: it can be found by its twin, and a repeated query is answered as
    often as it stands there. Rows without an id take no part either. With no
    other row than the query there is no result.
    """
    spark = vectors.sparkSession
    whole = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole).select(F.col("vec_id").cast("long"), "embedding")
    n, dims = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    result = "query_id long, place long, vec_id long, score long"
    if not n or not dims:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    path = scratch_path(spark, "vectors")
    (rows.mapInArrow(_whole_numbers(scale, dims), "vec_id long, length double, components binary")
     .repartitionByRange(math.ceil(n / SLOT), F.col("length").desc(), "vec_id")
     .select("vec_id", F.monotonically_increasing_id().alias("place"), "length", "components", F.spark_partition_id().alias("slot")).write.parquet(path))

    def reread() -> DataFrame:
        # Read anew for each side of a join, which then has columns of its own.
        return spark.read.schema(STORED + ", slot int").parquet(path)

    stored = reread()
    search = _search(k, dims, _axes(stored, dims))
    asked = stored.where(is_query)
    groups = math.ceil(asked.count() / GROUP) or 1
    asked = asked.withColumn("part", F.pmod(F.xxhash64("place"), F.lit(groups)).cast("int")).drop("slot")

    def answers(queries: DataFrame, slots: DataFrame) -> DataFrame:
        spread = slots.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        return queries.groupBy("part", "slot").cogroup(spread.groupBy("part", "slot")).applyInArrow(search, result)

    # The longest vectors set each query's score to beat.
    first = scratch_path(spark, "longest")
    bounds = reread().groupBy("slot").agg(F.max("length").alias("longest"))
    top = bounds.agg(F.min("slot"), F.max("slot")).first()
    answers(asked.withColumns({"slot": F.lit(top[0]), "beat": F.lit(None).cast("double")}), reread().where(F.col("slot") == top[0])).write.parquet(first)
    early = spark.read.schema(result).parquet(first)
    beat = early.groupBy("place").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).cast("double").alias("beat"))
    later = asked.join(beat, "place", "left").select("*", F.explode(F.sequence(F.lit(top[0]), F.lit(top[1]))).alias("slot")).where(F.col("slot") > top[0])
    later = later.join(bounds, "slot").where("beat is null or length * longest * (1 + 1e-9) + 1 >= beat").drop("longest")
    both = early.union(answers(later, reread().where(F.col("slot") > top[0])))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k)
    ranked = both.groupBy("place", "query_id").agg(best.alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "found.vec_id", (-F.col("found.less")).alias("score"))
