"""Token ids of a corpus in compressed binary shards that can be read at any position.

Texts are encoded in ascending order of document id and written in shards. A
shard is compressed by a grammar in the manner of Re-Pair: frequent pairs of
neighbouring ids are replaced by new symbols, again and again. The shard keeps
its rules and how many ids every symbol stands for, so that any range of ids
is found and expanded without reading the rest.

Shards are rows of a Parquet table, written by Spark's own committer:

    shard       place in the order of all shards
    docs, ends  document ids, and where each one's ids end in the shard
    rules       pairs of symbols, 32 bits each; rule r is symbol FIRST + r
    symbols     the compressed sequence, 32 bits each
    lengths     how many ids every rule stands for, 32 bits each

All numbers are little-endian.
"""

from __future__ import annotations

import json
import re
import sys
import types
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import words as _words
from tidewater.llm.words import mix, slices, text_bytes

#: The first symbol that is a rule; all token ids lie below.
FIRST = 1 << 18
#: Ids in a shard, about.
SHARD = 1 << 20
#: How often pairs stand in a shard that get rules, the most frequent ones first. A rule takes as much room as three symbols.
OFTEN = (16, 4)
#: Pieces of text whose ids a worker remembers, and how many ids they may have together.
REMEMBERED = 1_500_000
REMEMBERED_IDS = 16_000_000
#: Pieces that the tokenizer encodes at a time.
PORTION = 4096

SCHEMA = "shard long, n_tokens long, docs array<long>, ends array<long>, rules binary, symbols binary, lengths binary"

# How a tokenizer splits text whose single words can go to its model alone, and how that model spells bytes.
_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſЀ-ѿ]+")
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELT = {byte: 256 + k for k, byte in enumerate(sorted({*range(256)} - _PRINTED))}

# Classes of bytes for finding the borders at which byte-level BPE splits text in any case.
_OTHER, _BLANK, _LETTER, _MARK = range(4)
_CLASS = np.zeros(256, np.uint8)
_CLASS[[32, *range(9, 14)]] = _BLANK
_CLASS[[*range(33, 127)]] = _MARK
_CLASS[[*range(65, 91), *range(97, 123)]] = _LETTER
_STARTS = _CLASS >= _LETTER
#: First bytes of Latin and Cyrillic letters of two bytes; of these only the signs for times and divided by are none.
_WIDE = np.zeros(256, bool)
_WIDE[[0xC3, 0xC4, 0xC5, 0xD0, 0xD1]] = True
_STARTS |= _WIDE
_RAW = np.random.default_rng(23).integers(1, 2**63, 256).astype(np.uint64)


def borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of pieces that the tokenizer encodes alike alone and in their text.

    The tokenizer's own pattern ends a piece before a blank that stands between
    other characters, after a letter before a mark or digit, and after those
    before a letter, except behind an apostrophe. Longer white space and other
    characters stay with their neighbours.
    """
    kind = _CLASS[data]
    wide = np.flatnonzero(_WIDE[data])
    wide = wide[(data[wide] != 0xC3) | ((data[wide + 1] != 0x97) & (data[wide + 1] != 0xB7))]
    kind[wide] = kind[wide + 1] = _LETTER
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        before, after = kind[:-1], kind[1:]
        cut[1:] = (before == _LETTER) & (after == _MARK)
        cut[1:] |= (before == _MARK) & (after == _LETTER) & (data[:-1] != 39)
        blank = (after[:-1] == _BLANK) & (before[:-1] >= _LETTER) & _STARTS[data[2:]]
        cut[1:-1] |= blank
        # A single line feed, tab and so on is a piece of its own; a space goes with what follows.
        cut[2:] |= blank & (data[1:-1] != 32)
    rows = offsets[:-1][np.diff(offsets) > 0]
    cut[rows] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each different piece of text only once.

    The tokenizer looks for its added tokens, such as an end-of-text mark, before
    it splits a text, so a text that holds one is a single piece.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        added = [token["content"].encode() for token in json.loads(definition).get("added_tokens") or []]
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None
        split = json.loads(definition)
        self.plain = split.get("normalizer") is None and (split.get("pre_tokenizer") or {}) == _SPLIT and not any(_WORD.fullmatch(token.decode().replace(" ", "")) for token in added)
        self.forget()

    def forget(self) -> None:
        """Start without remembered pieces."""
        self.keys, self.where, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _encode(self, pieces: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids of all pieces, where each piece's ids begin, and their number.

        A single word goes straight to the tokenizer's model, as there is
        nothing to split. The other pieces follow after all words.
        """
        ids: list[int] = []
        model, word = self.tokenizer.model.tokenize, _WORD.fullmatch
        alone = [k for k, piece in enumerate(pieces) if word(piece)] if self.plain else []
        ends = []
        for k in alone:
            ids += [token.id for token in model(pieces[k].encode().decode("latin-1").translate(_SPELT))]
            ends.append(len(ids))
        other = np.ones(len(pieces), bool)
        other[alone] = False
        rest = np.flatnonzero(other).tolist()
        # The tokenizer's own results are large, so it gets some pieces at a time.
        for k in range(0, len(rest), PORTION):
            for found in self.tokenizer.encode_batch_fast([pieces[x] for x in rest[k:k + PORTION]], add_special_tokens=False):
                ids += found.ids
                ends.append(len(ids))
        where, count = np.zeros((2, len(pieces)), np.int64)
        order, stops = np.array(alone + rest, np.int64), np.array(ends, np.int64)
        where[order] = np.append(0, stops[:-1])
        count[order] = np.diff(stops, prepend=0)
        return ids, where, count

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, where, count = self._encode(pieces)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        where += self.used
        self.used += len(ids)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.where, self.count = (np.insert(a, at, b) for a, b in ((self.keys, keys), (self.where, where), (self.count, count)))

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts, each text followed by ``end``, and where each text's ids end."""
        data, offsets = text_bytes(column)
        starts = borders(data, offsets)
        raw = data.tobytes()
        rows = np.searchsorted(offsets, starts, "right") - 1
        marks = [m.start() for m in self.added.finditer(raw)] if self.added else []
        if marks:
            whole = np.zeros(len(column), bool)
            whole[np.searchsorted(offsets, marks, "right") - 1] = True
            keep = ~whole[rows] | (starts == offsets[rows])
            starts, rows = starts[keep], rows[keep]
        stops = np.append(starts[1:], len(data))[:len(starts)]
        power, inverse = _words._powers(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_RAW[data] * power[:len(data)], out=total[1:])
        keys = mix((total[stops] - total[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        unique, first = ordered[new], order[new]
        if len(self.keys) > REMEMBERED or self.used > REMEMBERED_IDS:
            self.forget()
        at = np.minimum(np.searchsorted(self.keys, unique), max(len(self.keys) - 1, 0))
        unknown = self.keys[at] != unique if len(self.keys) else np.ones(len(unique), bool)
        if unknown.any():
            self._learn(unique[unknown], [raw[starts[k]:stops[k]].decode() for k in first[unknown]])
            at = np.searchsorted(self.keys, unique)
        piece = np.empty(len(keys), np.int64)
        piece[order] = at[np.cumsum(new) - 1]
        count, where = self.count[piece], self.where[piece]
        sizes = np.bincount(rows, count, len(column)).astype(np.int64) + 1
        ends = np.cumsum(sizes)
        out = np.full(int(ends[-1]) if len(ends) else 0, end, np.int32)
        # Every piece's ids move on by one end id for each text before it.
        inner = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        out[np.arange(len(inner)) + np.repeat(rows, count)] = self.ids[np.repeat(where, count) + inner]
        return out, ends


def _encoder(definition: str) -> Encoder:
    """This worker's encoder. Workers serve many tasks, so it stays with the worker, in a module of its own."""
    kept = sys.modules.setdefault("_kept_encoders", types.ModuleType("_kept_encoders"))
    key = f"of_{zlib.crc32(definition.encode())}"
    if not hasattr(kept, key):
        setattr(kept, key, Encoder(definition))
    return getattr(kept, key)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules, symbols and the rules' lengths for a sequence of ids.

    Frequent pairs go first: all those that stand in the sequence as often as
    the first of ``OFTEN`` are replaced, from left to right and again and
    again, then those as often as the next. It ends when no pair is worth its
    rule. A pair that is rare can't become frequent, so after the first look
    at each frequency only pairs with a new symbol are counted, and those that
    lost an occurrence to a neighbouring pair.
    """
    symbols, rules, lengths = ids.astype(np.int32), [np.zeros((0, 2), np.int32)], np.zeros(0, np.int32)
    for often in OFTEN:
        at = np.arange(len(symbols) - 1)
        while True:
            pairs = symbols[at].astype(np.int64) << 32 | symbols[at + 1]
            if len(pairs) > 1 << 17:
                # Counting hashed pairs first leaves fewer of them to sort.
                place = pairs * 0x2545F4914F6CDD1D >> 40 & 0xFFFFF
                maybe = (np.bincount(place, minlength=1 << 20) >= often)[place]
                at, pairs = at[maybe], pairs[maybe]
            known, back, count = np.unique(pairs, return_inverse=True, return_counts=True)
            hit = (count >= often)[back]
            at, pair = at[hit], back[hit]
            # Within a run of neighbouring hits every second one can be replaced.
            start = np.flatnonzero(np.append(True, np.diff(at) > 1)[:len(at)])
            free = (np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))) % 2 == 0
            used = np.bincount(pair[free], minlength=len(known)) >= often
            free &= used[pair]
            if not free.any():
                break
            found = np.stack([known[used] >> 32, known[used] & 0xFFFFFFFF], 1).astype(np.int32)
            size = np.where(found < FIRST, 1, np.append(lengths, np.int32(1))[np.clip(found - FIRST, 0, len(lengths))])
            rule = FIRST + len(lengths) + np.cumsum(used) - 1
            rules.append(found)
            lengths = np.append(lengths, size.sum(1).astype(np.int32))
            taken, lost = at[free], at[~free]
            symbols[taken] = rule[pair[free]]
            gone = taken + 1
            symbols = np.delete(symbols, gone)
            taken -= np.searchsorted(gone, taken)
            look = np.zeros(len(symbols) + 1, bool)
            look[taken] = look[taken[taken > 0] - 1] = look[lost - np.searchsorted(gone, lost)] = True
            at = np.flatnonzero(look[:len(symbols) - 1])
    return np.concatenate(rules), symbols, lengths


def expand(rules: np.ndarray, symbols: np.ndarray, lengths: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids from ``start`` to ``stop`` of a compressed sequence; only symbols that cover the range are expanded, each different one once."""
    size = np.ones(FIRST + len(rules), np.int64)
    size[FIRST:] = lengths
    ends = np.cumsum(size[symbols])
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    part = symbols[low:high]
    skip = start - (int(ends[low - 1]) if low else 0)
    used = np.zeros(len(size), bool)
    used[part] = True
    flat = np.flatnonzero(used).astype(symbols.dtype)
    where = np.cumsum(np.where(used, size, 0)) - size
    while (rule := flat >= FIRST).any():
        place = np.arange(len(flat)) + np.cumsum(rule) - rule
        out = np.empty(len(flat) + int(rule.sum()), flat.dtype)
        out[place] = np.where(rule, 0, flat)
        both = rules[flat[rule] - FIRST]
        out[place[rule]], out[place[rule] + 1] = both[:, 0], both[:, 1]
        flat = out
    count = size[part]
    first = where[part] - (np.cumsum(count) - count)
    return flat[np.repeat(first, count) + np.arange(int(count.sum()))][skip:skip + stop - start]


def _encode(definition: str, end: int):
    """Arrow task: this partition's documents, in their order, as compressed shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(definition), TaskContext.get().partitionId() << 32
        docs: list[pa.Array] = []
        ids: list[np.ndarray] = []
        ends: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            rules, symbols, lengths = compress(np.concatenate(ids))
            values = [[number], [held], [pa.concat_arrays(docs).to_pylist()], [np.concatenate(ends)], [rules.astype("<u4").tobytes()], [symbols.astype("<u4").tobytes()], [lengths.astype("<u4").tobytes()]]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=["shard", "n_tokens", "docs", "ends", "rules", "symbols", "lengths"])

        for batch in batches:
            for part in slices(batch, "text"):
                found, stops = encoder.encode(part.column("text"), end)
                docs.append(part.column("doc"))
                ids.append(found)
                ends.append(held + stops)
                held += len(found)
                if held >= SHARD:
                    yield shard()
                    number, held, docs, ids, ends = number + 1, 0, [], [], []
        if docs:
            yield shard()
    return run


def write_token_files(docs: DataFrame, path: str, definition: str, end: int, doc: str = "doc_id", text: str = "text") -> None:
    """Encode all texts in ascending order of document id and write them below ``path``.

    ``definition`` is a tokenizer's JSON; it travels to the executors. Every
    text is followed by the id ``end``; null counts as empty. Documents without
    an id come first; rows that share an id follow each other in the order of
    their texts' hashes. An empty table gives no shards.
    """
    rows = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("doc", "tie").sortWithinPartitions("doc", "tie").select("doc", "text")
    ordered.mapInArrow(_encode(definition, end), SCHEMA).write.parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: per document of each shard, its ids' place, number and checksum."""
    for batch in batches:
        for row in batch.to_pylist():
            rules, symbols, lengths = (np.frombuffer(row[c], "<u4").astype(np.int32) for c in ("rules", "symbols", "lengths"))
            ids = expand(rules.reshape(-1, 2), symbols, lengths).astype("<u4")
            ends = np.array(row["ends"])
            starts = np.append(0, ends[:-1])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(row["docs"], pa.int64()), pa.array(row["base"] + starts), pa.array(ends - starts), pa.array(sums, pa.int64())], names=["doc", "start", "n_tokens", "ids_crc32"])


def read_documents(files: DataFrame) -> DataFrame:
    """Every document in token files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    # Shards are numbered within the task that wrote them. One number per task goes through the first window.
    sizes = files.select("shard", "n_tokens", F.shiftright("shard", 32).alias("task"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = sizes.groupBy("task").agg(F.sum("n_tokens").alias("held")).select("task", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("task").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    inner = sizes.select("task", F.col("shard").alias("of"), F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("inner"))
    bases = inner.join(tasks, "task").select("of", (F.col("earlier") + F.col("inner")).alias("base"))
    placed = files.join(bases, files["shard"] == bases["of"]).select("base", "docs", "ends", "rules", "symbols", "lengths")
    return placed.mapInArrow(_decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_ids(files: DataFrame, doc: int) -> list[int]:
    """The ids of one document, expanded from its own part of its shard."""
    row = files.where(F.array_contains("docs", F.lit(doc))).first()
    if row is None:
        return []
    place = row["docs"].index(doc)
    rules, symbols, lengths = (np.frombuffer(row[c], "<u4").astype(np.int32) for c in ("rules", "symbols", "lengths"))
    return expand(rules.reshape(-1, 2), symbols, lengths, row["ends"][place - 1] if place else 0, row["ends"][place]).tolist()
