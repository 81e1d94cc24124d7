"""Finding benchmark passages in training documents, edited copies included.

A passage that matches enough of an item holds a certain number of close
pairs: two words of the item with at most one word between them in the item
and in the passage. Seeds are the pairs at so many of the item's places that
every such passage holds one, however it was edited. The places whose pairs
are rarest in the corpus are taken. Documents that hold a seed are joined to
its items, and a Smith-Waterman alignment of the words around the seed with
the item's words says how much of the item is there. Words count without case
and punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.filters import hash_filter, places, unpacked
from tidewater.llm.words import hash_words, mix, slices
from tidewater.session import scratch_path

#: How many words the second word of a close pair stands behind the first, at most.
CLOSE = 2
#: What a replaced, added or missing word costs, against 1 for an equal word.
COST = 0.5
#: Words of an item that a passage must hold at least; shorter items must stand there whole.
LEAST_WORDS = 8


def _pairs(words: np.ndarray, apart: int) -> np.ndarray:
    """Hashes of every word with the one that stands ``apart`` words behind it."""
    return mix(words[:-apart] * np.uint64(0x8CB92BA72F3D8DD7) + words[apart:])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: every item's words."""
    for batch in batches:
        words, begin, _, _ = hash_words(batch.column("text"), bare=True)
        yield pa.RecordBatch.from_arrays([
            batch.column("item"), pa.array([words[a:b].tobytes() for a, b in zip(begin, begin[1:], strict=False)], pa.binary())], names=["item", "words"])


def needed(words: int, least: float) -> float:
    """The score that a passage must reach for an item of so many words. A single word is no passage."""
    return max(least * words, min(words, LEAST_WORDS), 2)


def _item_runs(least: float):
    """Arrow task: the close pairs at every place of an item, and at how many places they must be seeds.

    Let an alignment match m of the item's n words. Every word between two
    matched ones costs a half, so a score of s leaves room for at most
    2 * (m - s) of them, and at least s - 1 of the m - 1 gaps have one word or
    none. An alignment thus has close pairs at so many of the n - 1 places,
    and misses too few to avoid all seeds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for key, blob in zip(batch.column("key").to_pylist(), batch.column("words").to_pylist(), strict=True):
                words = np.frombuffer(blob, np.uint64)
                need = math.ceil(needed(len(words), least) - 1e-6)
                for apart in range(1, CLOSE + 1):
                    runs = _pairs(words, apart) if apart < len(words) else words[:0]
                    out += [(key, place, run, len(words) + 1 - need) for place, run in enumerate(runs.view(np.int64).tolist())]
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "place", "run", "seeds"])
    return run


def _known_runs(words: np.ndarray, begin: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Close pairs of all rows that a filter knows, in the order of the text: hash, row and first word."""
    rows = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    runs, word = [words[:0]], [rows[:0]]
    for apart in range(1, min(CLOSE + 1, len(words))):
        found = _pairs(words, apart)
        hits = np.flatnonzero(known[places(found)])
        hits = hits[rows[hits] == rows[hits + apart]]
        runs.append(found[hits])
        word.append(hits)
    first = np.concatenate(word)
    order = np.argsort(first, kind="stable")
    first = first[order]
    return np.concatenate(runs)[order], rows[first], first


def _count_runs(packed: np.ndarray):
    """Arrow task: how often the filter's runs stand in these documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unpacked(packed)
        for batch in batches:
            found = []
            for part in slices(batch, "text"):
                words, begin, _, _ = hash_words(part.column("text"), bare=True)
                found.append(_known_runs(words, begin, known)[0])
            runs, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts.astype(np.int64))], names=["run", "n"])
    return run


def _passages(packed: np.ndarray, reach: int):
    """Arrow task: stretches of documents that hold seeds, with ``reach`` words on either side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unpacked(packed)
        for batch in batches:
            # Passages leave slice by slice: those of a whole batch can be larger than its texts.
            for part in slices(batch, "text"):
                out: list[tuple] = []
                words, begin, _, _ = hash_words(part.column("text"), bare=True)
                runs, row, word = _known_runs(words, begin, known)
                if not len(runs):
                    continue
                new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (np.diff(word) > reach)))
                docs = part.column("doc").take(pa.array(row[new])).to_pylist()
                for doc, a, b in zip(docs, new, np.append(new[1:], len(runs)), strict=True):
                    first, end = begin[row[a]], begin[row[a] + 1]
                    low, high = max(first, word[a] - reach), min(end, word[b - 1] + 1 + reach)
                    out.append((doc, int(low - first), words[low:high].tobytes(), np.unique(runs[a:b]).view(np.int64)))
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())), strict=True)], names=["doc", "first_word", "passage", "runs"])
    return run


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of pairs of word sequences, and where in the passage each best alignment ends.

    Equal words give 1; a replaced, added or missing one costs ``COST``.
    """
    wide, tall = max(map(len, passages)), max(map(len, items))
    text, item = np.zeros((len(passages), wide), np.uint64), np.ones((len(items), tall), np.uint64)
    for k, (p, i) in enumerate(zip(passages, items, strict=True)):
        text[k, :len(p)], item[k, :len(i)] = p, i
    along = (np.arange(wide + 1) * COST).astype(np.float32)
    above = np.zeros((len(text), wide + 1), np.float32)
    best, ends = np.zeros(len(text), np.float32), np.zeros(len(text), np.int64)
    for row in range(tall):
        now = np.maximum(above - np.float32(COST), 0)
        step = np.where(text == item[:, row, None], np.float32(1), np.float32(-COST))
        np.maximum(now[:, 1:], above[:, :-1] + step, out=now[:, 1:])
        now = np.maximum.accumulate(now + along, 1) - along
        place = now.argmax(1)
        top = now[np.arange(len(now)), place]
        ends, best, above = np.where(top > best, place, ends), np.maximum(best, top), now
    return best, ends


def _score(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The share of each item that its passage holds, where that is enough."""
    for batch in batches:
        passages, items = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("passage", "words"))
        order = np.argsort([len(p) for p in passages], kind="stable")
        scores, ends = np.zeros(len(order)), np.zeros(len(order), np.int64)
        start = 0
        while start < len(order):
            # Pairs of like length together, about a million cells at a time.
            rows = order[start:start + max(1, min(256, 1_000_000 // (4 * len(passages[order[start]]) + 1)))]
            best, place = align([passages[k] for k in rows], [items[k] for k in rows])
            scores[rows] = best / np.array([max(1, len(items[k])) for k in rows])
            ends[rows] = place
            start += len(rows)
        enough = [s * len(i) >= needed(len(i), least) - 1e-4 for s, i in zip(scores, items, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("item"), pa.array(scores), pa.array(batch.column("first_word").to_numpy() + ends)],
                                         names=["doc", "item", "score", "end_word"]).filter(pa.array(enough, pa.bool_()))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, doc: str = "doc_id", text: str = "text",
               item: str = "item_id") -> DataFrame:
    """Documents with passages of benchmark items: doc, item, score and end_word, one row per pair.

    ``score`` is the alignment's score as a share of the item's words: 1 for a
    whole exact copy; pairs below ``least`` are left out, and so are passages
    that match fewer than ``LEAST_WORDS`` words, unless the item is shorter and
    stands there whole. Items of one word leak nothing. ``end_word`` is where
    the passage ends in the document, in words. Items and documents that are
    null or without words leak nothing. Rows that repeat an id give one row,
    that of the best alignment. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "items")
    (benchmark.select(F.col(item).cast("long").alias("item"), "text").where("text is not null")
     .mapInArrow(_item_words, "item long, words binary").write.parquet(path))
    items = spark.read.schema("item long, words binary").parquet(path).withColumn("key", F.xxhash64("item", "words"))
    runs = items.select("key", "words").dropDuplicates(["key"]).mapInArrow(_item_runs(least), "key long, place long, run long, seeds long")
    texts = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    counts = texts.select("text").mapInArrow(_count_runs(hash_filter(runs, "run")), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    # Pairs that no document holds take their share of the places, but need no search.
    by_place = runs.join(counts, "run", "left").groupBy("key", "place", "seeds").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.collect_set(F.when(F.col("n") > 0, F.col("run"))).alias("runs"))
    ranked = by_place.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("n", "place")))
    path = scratch_path(spark, "seeds")
    ranked.where("rank <= seeds").select("key", F.explode("runs").alias("run")).distinct().write.parquet(path)
    seeds = spark.read.schema("key long, run long").parquet(path)
    # Words between matched ones make a passage longer than its item.
    longest = (items.agg(F.max(F.length("words"))).first()[0] or 0) // 8
    reach = math.ceil(longest * (1 + 2 * max(0, 1 - least)))
    found = texts.mapInArrow(_passages(hash_filter(seeds, "run"), reach), "doc long, first_word long, passage binary, runs array<long>")
    path = scratch_path(spark, "passages")
    found.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.schema("doc long, first_word long, passage binary, runs array<long>, id long").parquet(path)
    # Only numbers meet the seeds; a passage travels once for each of its items.
    met = found.select("id", F.explode("runs").alias("run")).join(seeds, "run").select("id", "key").distinct()
    pairs = found.drop("runs").join(met, "id").join(items.select("key", "item", "words").dropDuplicates(["key"]), "key")
    scored = pairs.select("doc", "first_word", "passage", "item", "words").mapInArrow(lambda batches: _score(batches, least), "doc long, item long, score double, end_word long")
    best = scored.groupBy("doc", "item").agg(F.max(F.struct("score", "end_word")).alias("best"))
    return best.select(F.col("doc").alias(doc), F.col("item").alias(item), "best.score", "best.end_word")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, doc: str = "doc_id") -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns.

    Every row is judged by its own text, also if it has no id or shares it.
    """
    rows = docs.withColumn("__row", F.xxhash64(doc, "text"))
    leaks = find_leaks(rows.select("__row", "text"), benchmark, least, "__row").select("__row").distinct()
    return rows.join(leaks, "__row", "left_anti").select(*docs.columns)
