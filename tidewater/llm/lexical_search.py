"""The best-matching documents of every item by a BM25 score in whole numbers.

A document matches an item by some of its terms, written as a mask with one
bit per term. Documents with the same mask can score no more than the mask's
terms allow, so they are grouped by mask, and groups are evaluated from the
highest limit down until the best scores found can't be reached any more.
Most documents hold common terms only and are never scored.

Every task does this for its own documents and hands on the best ones of each
item; the best of those are the answer. What a task keeps per item is bounded,
and no pairs of items and documents are shuffled.

A term is a run of ASCII letters, ASCII digits and characters beyond ASCII;
A-Z count in lower case. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import hash_runs, slices, text_bytes
from tidewater.operators.grouping import rank_within

#: Items that one pass over the documents ranks. More items take more passes.
ITEMS = 20_000
#: Documents that are scored at a time.
SCORED = 256

_BORDERS = np.zeros(256, bool)
_BORDERS[:128] = True
_BORDERS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


@dataclass
class Terms:
    """All terms of some items, and which of them each item has."""

    hashes: np.ndarray
    items: list[np.ndarray]

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of every word among the terms, -1 for other words."""
        if not len(self.hashes):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, -1)


def terms_of(texts: list[str | None]) -> Terms:
    """The terms of a list of texts."""
    words, begin, _, _ = hash_runs(*text_bytes(pa.array(texts, pa.string())), _BORDERS)
    hashes, place = np.unique(words, return_inverse=True)
    return Terms(hashes, [np.unique(place[a:b]) for a, b in zip(begin[:-1], begin[1:], strict=True)])


def _statistics(terms: Terms):
    """Arrow task: for every term the number of documents that hold it; in row -1 all documents with terms and their length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, docs, length = np.zeros(len(terms.hashes), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                words, begin, _, _ = hash_runs(*text_bytes(part.column("text")), _BORDERS)
                size = np.diff(begin)
                docs, length = docs + int((size > 0).sum()), length + len(words)
                term = terms.find(words)
                known = term >= 0
                pairs = np.unique(np.repeat(np.arange(part.num_rows), size)[known] * len(holders) + term[known])
                holders += np.bincount(pairs % max(len(holders), 1), minlength=len(holders))
        at = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, at)), pa.array(np.append(docs, holders[at])), pa.array(np.append(length, 0 * at))], names=["term", "docs", "length"])
    return run


class _Best:
    """The best documents of one item so far; null ids come last among equal scores."""

    def __init__(self, most: int):
        self.most = most
        self.rows = np.zeros((0, 3), np.int64)

    def limit(self) -> int:
        """Lower scores can't join any more."""
        return int(self.rows[-1, 0]) if len(self.rows) == self.most else 1

    def add(self, score: np.ndarray, doc: np.ndarray, missing: np.ndarray) -> None:
        good = score > 0
        rows = np.concatenate([self.rows, np.stack([score[good], missing[good].astype(np.int64), doc[good]], 1)])
        self.rows = rows[np.lexsort((rows[:, 2], rows[:, 1], -rows[:, 0]))[:self.most]]


def _rank_part(terms: Terms, weight: np.ndarray, best: list[_Best], row: np.ndarray, term: np.ndarray, count: np.ndarray,
               length: np.ndarray, doc: np.ndarray, missing: np.ndarray) -> None:
    """Add documents to the best of each item.

    ``row``, ``term`` and ``count`` list every term of every document, sorted
    by term, then row. ``length`` is 8 times each document's length factor.
    """
    part = 1_000_000_000 * count // (1000 * count + length[row])
    begin = np.searchsorted(term, np.arange(len(terms.hashes) + 1))
    # No document gets more from a term than the one that gets most.
    most = np.zeros(len(terms.hashes), np.int64)
    np.maximum.at(most, term, part)
    for own, top in zip(terms.items, best, strict=True):
        if not len(own):
            continue
        blocks = [own[k:k + 63] for k in range(0, len(own), 63)]
        mask, limit = np.zeros(len(doc), np.int64), np.zeros(1, np.int64)
        group = np.zeros(len(doc), np.int64)
        for block in blocks:
            mask[:] = 0
            for bit, t in enumerate(block):
                mask[row[begin[t]:begin[t + 1]]] |= 1 << bit
            # Groups of the blocks before, parted by this block's masks.
            known, of = np.unique(mask, return_inverse=True)
            value = np.zeros(len(known), np.int64)
            for bit, t in enumerate(block):
                value += (known >> bit & 1) * weight[t] * most[t]
            pairs, place = np.unique(group * len(known) + of, return_inverse=True)
            limit = limit[pairs // len(known)] + value[pairs % len(known)]
            group = place
        reach = limit[group]
        order = np.argsort(-reach, kind="stable")
        order = order[reach[order] > 0]
        for start in range(0, len(order), SCORED):
            if reach[order[start]] < top.limit():
                break
            chosen = order[start:start + SCORED]
            chosen = np.sort(chosen[reach[chosen] >= top.limit()])
            score = np.zeros(len(chosen), np.int64)
            for t in own:
                holders, gain = row[begin[t]:begin[t + 1]], part[begin[t]:begin[t + 1]]
                if len(holders):
                    at = np.minimum(np.searchsorted(holders, chosen), len(holders) - 1)
                    score += np.where(holders[at] == chosen, weight[t] * gain[at], 0)
            top.add(score, doc[chosen], missing[chosen])


def _search(terms: Terms, weight: np.ndarray, docs: int, total: int, most: int):
    """Arrow task: the best of this partition's documents for every item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(most) for _ in terms.items]
        for batch in batches:
            found, lengths, before = [], [], 0
            for part in slices(batch, "text"):
                words, begin, _, _ = hash_runs(*text_bytes(part.column("text")), _BORDERS)
                size = np.diff(begin)
                term = terms.find(words)
                known = term >= 0
                # Term first, so that all of a batch is sorted by one merge.
                keys, count = np.unique((term[known] << 32) + before + np.repeat(np.arange(part.num_rows), size)[known], return_counts=True)
                found.append(np.stack([keys, count], 1))
                lengths.append(size)
                before += part.num_rows
            if not found:
                continue
            pairs = np.concatenate(found)
            pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
            factor = 8 * (10 + 90 * np.concatenate(lengths) * docs // max(total, 1))
            ids = batch.column("doc")
            _rank_part(terms, weight, best, pairs[:, 0] & 0xFFFFFFFF, pairs[:, 0] >> 32, pairs[:, 1], factor,
                       ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False))
        rows = [(item, None if missing else doc, score) for item, top in enumerate(best) for score, missing, doc in top.rows.tolist()]
        yield pa.RecordBatch.from_pylist([dict(zip(("item", "doc", "score"), r, strict=True)) for r in rows], pa.schema([("item", pa.int32()), ("doc", pa.int64()), ("score", pa.int64())]))
    return run


def search(docs: DataFrame, items: DataFrame, most: int = 10, doc: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents of every item: item, rank (from 1), doc and score.

    Equal scores go to the smaller document id. Documents without a term of
    the item are left out, so an item whose terms occur nowhere, or that has
    none, has no row. Items that repeat with the same text are ranked once.
    Repeated documents count and rank each for itself, null texts have no
    terms. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    asked = items.select(F.col(item).alias("item"), F.col(text).alias("text")).distinct()
    passes = max(1, -(-asked.count() // ITEMS))
    result = None
    for k in range(passes):
        # A bounded number of items at a time; all documents meet each of them.
        some = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).orderBy("item", "text").collect()
        terms = terms_of([row.text for row in some])
        counted = texts.select("text").mapInArrow(_statistics(terms), "term long, docs long, length long").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("length").alias("length"))
        holders, number, length = np.zeros(len(terms.hashes)), 0, 0
        for row in counted.collect():
            if row.term < 0:
                number, length = row.docs, row.length
            else:
                holders[row.term] = row.docs
        weight = np.floor(1000 * np.log((2 * number + 2) / (2 * holders + 1))).astype(np.int64)
        found = texts.mapInArrow(_search(terms, weight, number, length, most), "at int, doc long, score long")
        ranked = rank_within(found, ["at"], [F.desc("score"), F.asc_nulls_last("doc")], most)
        names = spark.createDataFrame([(at, row.item) for at, row in enumerate(some)], f"at int, item {asked.schema['item'].dataType.simpleString()}")
        named = ranked.join(names, "at").select(F.col("item").alias(item), "rank", F.col("doc").alias(doc), "score")
        result = named if result is None else result.union(named)
    return result
