"""Finding credentials in texts by fixed patterns and by formats learned from known credentials.

Fixed patterns find the plain cases. What they find also teaches two
probabilistic automata by grammar inference: the examples form a prefix tree,
and states whose continuations are statistically alike are merged (the Alergia
test, by Hoeffding's bound), once for credentials and once for ordinary long
tokens. Every other long token in a text is then a credential if the first
automaton makes it much likelier than the second.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import slices, text_bytes
from tidewater.operators.grouping import rank_within
from tidewater.session import scratch_path

#: Kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "format")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")

#: Tokens of at least this many characters are candidates.
LEAST = 16
#: Natural logarithm of how much likelier a format must make a token than ordinary text does.
MARGIN = 10.0
#: Natural logarithm of the probability of a symbol that ordinary tokens have never had at its place.
UNSEEN = math.log(1e-5)

_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *map(ord, "+/_=-")]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(":"), ord("=")]] = True

#: Letters and digits as classes: digits 0, hexadecimal letters a and A, the other letters g and G.
_CLASSES = str.maketrans("123456789bcdefBCDEF" + "hijklmnopqrstuvwxyzHIJKLMNOPQRSTUVWXYZ", "0" * 9 + "a" * 5 + "A" * 5 + "g" * 19 + "G" * 19)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind's place in ``KINDS`` and end of all matches of the fixed patterns, in that order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 32]
    return sorted(found)


class Automaton:
    """A probabilistic automaton over character classes, inferred from example strings."""

    def __init__(self, examples: list[str], doubt: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[Counter] = [Counter()]
        for example in examples:
            state = 0
            for symbol in example.translate(_CLASSES):
                self.seen[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append(Counter())
                state = self.next[state][symbol]
            self.seen[state][""] += 1
        self.width = math.sqrt(0.5 * math.log(2 / doubt))
        self._merge_all()
        self.logs = [{s: math.log(n / seen.total()) for s, n in seen.items()} for seen in self.seen]

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states' continuations differ by no more than chance explains."""
        open_pairs = [(a, b)]
        while open_pairs:
            a, b = open_pairs.pop()
            n, m = self.seen[a].total(), self.seen[b].total()
            if not n or not m:
                continue
            most = self.width * (n**-0.5 + m**-0.5)
            if any(abs(self.seen[a][s] / n - self.seen[b][s] / m) > most for s in self.seen[a].keys() | self.seen[b].keys()):
                return False
            open_pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys() if self.next[a][s] != self.next[b][s]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Merge the tree below b into state a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge_all(self) -> None:
        fixed = [0]
        while True:
            known = set(fixed)
            fringe = [(state, symbol, child) for state in fixed for symbol, child in sorted(self.next[state].items()) if child not in known]
            if not fringe:
                return
            state, symbol, child = max(fringe, key=lambda x: self.seen[x[2]].total())
            like = next((f for f in fixed if self._alike(f, child)), None)
            if like is None:
                fixed.append(child)
            else:
                self.next[state][symbol] = like
                self._fold(like, child)

    def likelihood(self, token: str, unseen: float = -math.inf) -> float:
        """Natural logarithm of the token's probability; ``unseen`` is that of a symbol that no example has at its place."""
        state, total = 0, 0.0
        for symbol in token.translate(_CLASSES):
            total += self.logs[state].get(symbol, unseen)
            state = self.next[state].get(symbol, state)
        return total + self.logs[state].get("", unseen)


def _long_tokens(part: pa.RecordBatch) -> tuple[list[list[tuple[int, int]]], np.ndarray, bytes, np.ndarray]:
    """Per row the bytes at which candidates start and end in it; whether it has a sign of an assignment; all bytes and offsets."""
    data, offsets = text_bytes(part.column("text"))
    per_row: list[list[tuple[int, int]]] = [[] for _ in range(part.num_rows)]
    # A gap after each row keeps tokens of neighbours apart.
    spaced = np.zeros(len(data) + part.num_rows + 1, bool)
    row_of = np.repeat(np.arange(part.num_rows), np.diff(offsets))
    spaced[1:][np.arange(len(data)) + row_of] = _TOKEN[data]
    edges = np.flatnonzero(spaced[1:] != spaced[:-1])
    starts, ends = edges[::2], edges[1::2]
    keep = ends - starts >= LEAST
    rows = np.searchsorted(offsets[:-1] + np.arange(part.num_rows), starts[keep], "right") - 1
    first = offsets[rows] + rows
    for row, a, b in zip(rows.tolist(), (starts[keep] - first).tolist(), (ends[keep] - first).tolist(), strict=True):
        per_row[row].append((a, b))
    signs = np.append(0, np.cumsum(_SIGN[data]))[offsets]
    return per_row, np.diff(signs) > 0, data.tobytes(), offsets


def _scan(part: pa.RecordBatch) -> Iterator[tuple[bytes, list[tuple[int, int, int]], list[tuple[int, str]]]]:
    """Per row: its bytes, its base spans, and its long tokens with their first bytes."""
    per_row, signs, data, offsets = _long_tokens(part)
    for row, tokens in enumerate(per_row):
        own = data[offsets[row]:offsets[row + 1]]
        words = [(a, own[a:b].decode()) for a, b in tokens]
        # Only an assignment's sign or a long token can hold a match.
        look = signs[row] or any("AKIA" in w or len(w) >= 32 for _, w in words)
        spans = base_spans(own.decode()) if look else []
        yield own, spans, words


class _Places:
    """Looks up code points and free places of one text, whose spans are sorted by start."""

    def __init__(self, own: bytes, spans: list[tuple[int, int, int]]):
        # Every byte but a continuation byte begins a code point.
        self.points = np.append(0, np.cumsum(np.frombuffer(own, np.uint8) & 0xC0 != 0x80))
        self.starts = [a for a, _, _ in spans]
        self.reach = list(accumulate((b for _, _, b in spans), max))

    def point(self, byte: int) -> int:
        """Code points before a byte."""
        return int(self.points[byte])

    def free(self, start: int, end: int) -> bool:
        """Whether no span overlaps this one."""
        before = bisect_left(self.starts, end)
        return before == 0 or self.reach[before - 1] <= start


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: credentials that the fixed patterns find, and ordinary long tokens."""
    for batch in batches:
        out: set[tuple[str, bool]] = set()
        for part in slices(batch, "text"):
            for own, spans, tokens in _scan(part):
                if spans:
                    text = own.decode()
                    out.update((ASSIGN.match(text[a:b])[2] if kind == 0 else text[a:b], True) for a, kind, b in spans)
                else:
                    out.update((w, False) for _, w in tokens)
        values = sorted(x for x in out if len(x[0]) >= LEAST)
        yield pa.RecordBatch.from_arrays([pa.array([v for v, _ in values], pa.string()), pa.array([s for _, s in values], pa.bool_())], names=["value", "secret"])


def learn_formats(docs: DataFrame, most: int = 400) -> tuple[Automaton, Automaton] | None:
    """Automata of credentials and of ordinary tokens, each from at most ``most`` different examples.

    Examples are shared among shapes (length and kinds of characters) and
    chosen by hash, so that rare formats are learned beside common ones. None
    where the fixed patterns find no credential to learn from.
    """
    found = docs.select("text").mapInArrow(_examples, "value string, secret boolean")
    shape = F.concat_ws(" ", F.length("value"), *[F.col("value").rlike(c) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")])
    path = scratch_path(docs.sparkSession, "examples")
    ranked = rank_within(found.groupBy("value").agg(F.max("secret").alias("secret")).withColumn("shape", shape), ["secret", "shape"], [F.xxhash64("value"), F.col("value")], most)
    ranked.write.parquet(path)
    stored = docs.sparkSession.read.schema("value string, secret boolean, shape string, rank int").parquet(path)
    kinds = [[r["value"] for r in stored.where(F.col("secret") == wanted).orderBy("rank", F.xxhash64("value"), "value").limit(most).collect()] for wanted in (True, False)]
    return (Automaton(kinds[0]), Automaton(kinds[1] or ["a"])) if kinds[0] else None


def _find(formats: tuple[Automaton, Automaton] | None):
    """Arrow task: all spans of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for own, spans, tokens in _scan(part):
                    likely = [(a, w) for a, w in tokens if formats and formats[0].likelihood(w) - formats[1].likelihood(w, UNSEEN) >= MARGIN]
                    places = _Places(own, spans) if likely else None
                    more = [(start, 3, start + len(w)) for a, w in likely if places.free(start := places.point(a), start + len(w))]
                    out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans + more)])
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(out, kind)], names=["doc", "spans"])
    return run


def find_secrets(docs: DataFrame, formats: tuple[Automaton, Automaton] | None, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with ``spans``: an array of kind, start and end in code points, by start.

    Kinds are assign, access and hex for the fixed patterns, which may
    overlap each other, and format for further tokens. Null and empty texts
    have none. One row per input row; other columns are ignored.
    """
    rows = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(_find(formats), "doc long, spans array<struct<kind: string, start: long, end: long>>").withColumnRenamed("doc", doc)
