"""Phrases whose words stand together more often than apart, mined from whole texts.

Every word position is the start of a suffix, and a phrase is frequent if
many suffixes begin with it. Suffixes are routed by their two leading words,
so all that share a phrase meet in one task. There a multikey three-way
quicksort orders pointers to them word by word, down to the longest phrase:
the size of every partition of equal words is the count of a phrase, and
partitions that are too small are abandoned at once.

Few suffixes travel. A phrase is no more frequent than its words and pairs,
so a suffix ends before the first word or pair that isn't frequent, and equal
ones of a task are sent once, with their number. Words are 64-bit hashes that
include the text's language, which keeps the languages apart.

Texts count in lower case (A-Z) and fall into pieces at . , ; : ! ? and line
breaks; words of a piece are parted by spaces and tabs. No phrase crosses a
piece. Null and empty texts hold no words; a null language is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.filters import hash_filter, places, unpacked
from tidewater.llm.words import hash_runs, mix, slices, text_bytes
from tidewater.operators.grouping import rank_within
from tidewater.session import scratch_path

#: Words of the longest phrase.
LONGEST = 4
#: Suffixes that a task sorts at a time, unless more share their leading words.
SORTED = 1 << 18
#: Partitions of up to this many suffixes are finished with a plain sort.
SMALL = 1 << 12

_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BORDERS = _PIECE_ENDS.copy()
_BORDERS[[0x20, 0x09]] = True
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _read(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Word hashes, whether each word's successor follows in its piece, each word's row, and where the words lie."""
    data, offsets = text_bytes(part.column("text"))
    words, begin, starts, ends = hash_runs(data, offsets, _BORDERS)
    rows = np.repeat(np.arange(part.num_rows), np.diff(begin))
    languages = part.column("lang").dictionary_encode()
    seeds = np.array([hash_text(name) for name in languages.dictionary.to_pylist()], np.uint64)
    keys = mix(words ^ mix(seeds)[languages.indices.to_numpy(zero_copy_only=False)[rows]]) | np.uint64(1)
    piece = np.cumsum(_PIECE_ENDS[data])[starts] if len(starts) else starts
    follows = np.zeros(len(keys), bool)
    follows[:-1] = (rows[1:] == rows[:-1]) & (piece[1:] == piece[:-1])
    return keys, follows, rows, (data, starts, ends)


def hash_text(text: str) -> int:
    """A 63-bit hash of a short text that is the same in every process."""
    value = 7
    for byte in text.encode():
        value = (value * 1_000_003 + byte + 1) % (2**63 - 25)
    return value


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and numbers of equal keys."""
    _, first, count = np.unique(keys, return_index=True, return_counts=True)
    return first, count


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: every slice's different words with their number."""
    for batch in batches:
        for part in slices(batch, "text"):
            keys, _, rows, (data, starts, ends) = _read(part)
            first, count = _grouped(keys)
            raw = data.tobytes().translate(_LOWER)
            texts = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), part.column("lang").take(pa.array(rows[first])), pa.array(texts, pa.string()), pa.array(count)], names=["key", "lang", "word", "n"])


def _pair_keys(keys: np.ndarray, follows: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every position with a successor, and whether both words are frequent."""
    after = np.append(keys[1:], np.uint64(0))
    known = frequent[places(keys)]
    return mix(keys * _PAIR + after), follows & known & np.append(known[1:], False)


def _collected(batches: Iterator[pa.RecordBatch], rows_of, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of all slices of a task, equal ones merged with their number, about ``size`` at a time."""
    held: list[np.ndarray] = []
    count = 0

    def merged():
        rows = np.concatenate(held)
        key = rows[:, 0].copy()
        for k in range(1, rows.shape[1]):
            key = mix(key * _PAIR + rows[:, k])
        first, number = _grouped(key)
        # Rows with the same leading words stand together, which makes them small on the way.
        order = np.lexsort(rows[first, :2].T)
        return rows[first[order]], number[order]

    for batch in batches:
        for part in slices(batch, "text"):
            held.append(rows_of(part))
            count += len(held[-1])
            if count >= size:
                yield merged()
                held, count = [], 0
    if count:
        yield merged()


def _pairs(words: np.ndarray):
    """Arrow task: pairs of frequent neighbouring words with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = unpacked(words)

        def rows_of(part: pa.RecordBatch) -> np.ndarray:
            keys, follows, _, _ = _read(part)
            pairs, good = _pair_keys(keys, follows, frequent)
            return pairs[good][:, None]

        for rows, number in _collected(batches, rows_of):
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0].view(np.int64)), pa.array(number)], names=["pair", "n"])
    return run


def _suffixes(words: np.ndarray, pairs: np.ndarray):
    """Arrow task: suffixes of up to LONGEST words, each ended before its first infrequent pair, with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known = unpacked(words), unpacked(pairs)

        def rows_of(part: pa.RecordBatch) -> np.ndarray:
            keys, follows, _, _ = _read(part)
            pair, good = _pair_keys(keys, follows, frequent)
            good &= known[places(pair)]
            at = np.flatnonzero(good)
            rows = np.zeros((len(at), LONGEST), np.uint64)
            rows[:, 0] = keys[at]
            still = np.ones(len(at), bool)
            for k in range(1, LONGEST):
                still = still & good[np.minimum(at + k - 1, len(good) - 1)]
                rows[still, k] = keys[at[still] + k]
            return rows

        for rows, number in _collected(batches, rows_of, 1 << 19):
            yield pa.RecordBatch.from_arrays([*(pa.array(rows[:, k].view(np.int64)) for k in range(LONGEST)), pa.array(number)], names=[*_COLUMNS, "n"])
    return run


_COLUMNS = [f"w{k}" for k in range(LONGEST)]


def _sort_small(suffixes: np.ndarray, number: np.ndarray, pointers: np.ndarray, depth: int, least: int) -> list[tuple[int, int, int]]:
    """Finish a small partition with one plain sort: its equal partitions at every depth from ``depth`` on."""
    words = suffixes[pointers, depth:]
    order = np.lexsort(words.T[::-1])
    words, pointers = words[order], pointers[order]
    new, found = np.zeros(len(words), bool), []
    new[0] = True
    for k in range(words.shape[1]):
        new[1:] |= words[1:, k] != words[:-1, k]
        starts = np.flatnonzero(new)
        count = np.add.reduceat(number[pointers], starts)
        kept = (count >= least) & (words[starts, k] != 0)
        found += zip(pointers[starts[kept]].tolist(), [depth + k + 1] * int(kept.sum()), count[kept].tolist(), strict=True)
    return found


def sort_suffixes(suffixes: np.ndarray, number: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to suffixes; returns (a suffix, words, count) of every frequent prefix.

    A row of ``suffixes`` holds word keys, 0 after its end, and stands for
    ``number`` occurrences. Partitions with fewer than ``least`` are abandoned.
    """
    found, open_parts = [], [(np.arange(len(suffixes)), 0)]
    while open_parts:
        pointers, depth = open_parts.pop()
        if number[pointers].sum() < least:
            continue
        if len(pointers) <= SMALL:
            found += _sort_small(suffixes, number, pointers, depth, least)
            continue
        keys = suffixes[pointers, depth]
        pivot = keys[len(keys) // 2]
        equal, below = keys == pivot, keys < pivot
        if not equal.all():
            open_parts += [(pointers[below], depth), (pointers[~(below | equal)], depth)]
            pointers = pointers[equal]
        count = int(number[pointers].sum())
        if pivot and count >= least:
            found.append((int(pointers[0]), depth + 1, count))
            if depth + 1 < suffixes.shape[1]:
                open_parts.append((pointers, depth + 1))
    return found


def _sort(least: int):
    """Arrow task: frequent phrases of suffixes that arrive grouped by their leading words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        count = 0

        def phrases(rows: np.ndarray) -> pa.RecordBatch:
            suffixes = rows[:, :LONGEST].view(np.uint64)
            found = np.array([f for f in sort_suffixes(suffixes, rows[:, LONGEST], least) if f[1] > 1], np.int64).reshape(-1, 3)
            words = rows[found[:, 0], :LONGEST]
            size = found[:, 1]
            flat = words[np.arange(LONGEST) < size[:, None]]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), pa.array(flat))
            return pa.RecordBatch.from_arrays([lists, pa.array(found[:, 2])], names=["words", "a"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.stack([c.to_numpy() for c in batch.columns], 1))
            count += batch.num_rows
            if count >= SORTED:
                rows = np.concatenate(held)
                # Suffixes with the last leading words may go on in the next batch.
                last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(1))
                if len(last):
                    cut = int(last[-1]) + 1
                    yield phrases(rows[:cut])
                    rows = rows[cut:]
                held, count = [rows], len(rows)
        if count:
            yield phrases(np.concatenate(held))
    return run


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_phrases(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All words with their number (key, lang, word, n), and all phrases of 2 to 4 words that occur ``least`` times (words, a).

    ``words`` lists the phrase's keys in the table of words.
    """
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    words = _stored(texts.mapInArrow(_words, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "words")
    known = hash_filter(words.where(F.col("n") >= least), "key")
    pairs = texts.mapInArrow(_pairs(known), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    schema = ", ".join(f"{c} long" for c in [*_COLUMNS, "n"])
    suffixes = texts.mapInArrow(_suffixes(known, hash_filter(pairs, "pair")), schema)
    # Suffixes with the same leading words meet, and equal ones of all tasks become one row there.
    merged = suffixes.repartition("w0", "w1").groupBy(*_COLUMNS).agg(F.sum("n").alias("n"))
    routed = merged.sortWithinPartitions("w0", "w1")
    return words, _stored(routed.mapInArrow(_sort(least), "words array<long>, a long"), "phrases")


def _parts(longest: int, part) -> Column:
    """``part(k)`` for every k from 1 to the phrase's words less one."""
    return F.array_compact(F.array(*[F.when(F.size("words") > k, part(k)) for k in range(1, longest)]))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``most`` strongest phrases of 2 to 4 words among those that occur ``least`` times.

    A phrase is cut in two at every place; its score is twice its count over
    the mean count of the parts, in millionths, rounded down, at its weakest
    place (the first one, if tied). A phrase gives way to a longer one that
    holds it and occurs at least 80% as often.

    Returns lang, rank, phrase, its count a, the counts l and r of its parts,
    n (all words of the language) and score. Ties in score go to the higher
    count, then to the smaller phrase in the order of its UTF-8 bytes. A text
    counts as often as it is repeated. Other columns are ignored.
    """
    words, phrases = frequent_phrases(docs, least, text, lang)
    # Counts of everything that can be a part, by the same kind of key.
    counts = phrases.select(F.xxhash64("words").alias("part"), F.col("a").alias("n")).union(
        words.where(F.col("n") >= least).select(F.xxhash64(F.array("key")).alias("part"), "n"))
    cuts = phrases.select("words", "a", F.explode(_parts(LONGEST, lambda k: F.struct(
        F.lit(k).alias("k"), F.xxhash64(F.slice("words", 1, k)).alias("left"), F.xxhash64(F.slice("words", k + 1, LONGEST)).alias("right")))).alias("cut"))
    left, right = (counts.toDF(f"{side}_part", side) for side in ("l", "r"))
    scored = cuts.join(left, F.col("cut.left") == left["l_part"]).join(right, F.col("cut.right") == right["r_part"])
    # Decimals hold every product exactly.
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = scored.select("words", "a", F.struct(score.alias("score"), F.col("cut.k").alias("k"), "l", "r").alias("at")).groupBy("words", "a").agg(F.min("at").alias("at"))

    inner = F.array_compact(F.array(*[
        F.when((F.size("words") > size) & (F.size("words") >= start + size), F.xxhash64(F.slice("words", start + 1, size)))
        for size in range(2, LONGEST) for start in range(LONGEST - size + 1)]))
    held = phrases.where(F.size("words") > 2).select(F.explode(inner).alias("part"), F.col("a").alias("longer"))
    held = held.groupBy("part").agg(F.max("longer").alias("longer"))
    kept = weakest.join(held, F.xxhash64("words") == held["part"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * 80))

    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    first = words.select(F.col("key").alias("first"), "lang")
    placed = kept.join(first, F.col("words")[0] == first["first"]).select("lang", "words", "a", "at.*")
    # Ties at the end stay in until their texts are known.
    strongest = _stored(placed.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))).where(F.col("place") <= most), "strongest")
    spelt = strongest.select(F.xxhash64("words").alias("id"), F.posexplode("words").alias("k", "key")).join(words.select("key", "word"), "key")
    texts = spelt.groupBy("id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    named = strongest.join(texts, F.xxhash64("words") == texts["id"]).join(totals, "lang")
    ranked = rank_within(named, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
