"""A quality classifier whose model is a short list of readable rules.

Texts are described by a few statistics, taken from their bytes in Arrow tasks. Small
boosted trees over a bounded sample of labelled rows propose rules: every path
from a root to a node is a conjunction of thresholds. A lasso logistic
regression keeps the few rules that matter, and their weighted sum becomes a
Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import hash_words, slices, text_bytes

#: One condition: statistic, whether it must lie above the threshold (else at most there), threshold.
Condition = tuple[str, bool, float]


#: What describes a whole text, all as shares of its characters or words but for the mean word length and the words' logarithm.
STATISTICS = ("word_length", "symbols", "capitals", "digits", "repeats", "bare_symbols", "words")

_SYMBOL, _CAPITAL, _DIGIT = (np.zeros(256, bool) for _ in range(3))
_SYMBOL[[*range(33, 44), 47, *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_CAPITAL[65:91] = True
_DIGIT[48:58] = True


def measure(column: pa.Array) -> np.ndarray:
    """Statistics of every text of a string column (text, statistic); null counts as empty."""
    data, offsets = text_bytes(column)
    words, begin, starts, ends = hash_words(column)

    def count(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[borders])

    chars, n = np.maximum(count((data & 0xC0) != 0x80, offsets), 1), np.maximum(np.diff(begin), 1)
    capital = _CAPITAL[data]
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] <= 0x9E)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    first = begin[:-1][begin[:-1] < len(words)]
    again[first] = False
    marks = np.append(0, np.cumsum(_SYMBOL[data]))
    bare = marks[ends] - marks[starts] == ends - starts
    return np.stack([chars / n, count(_SYMBOL[data], offsets) / chars, count(capital, offsets) / chars, count(_DIGIT[data], offsets) / chars,
                     count(again, begin) / n, count(bare, begin) / n, np.log1p(np.diff(begin))], 1)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: every row with its text's statistics."""
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([part.column("row"), *map(pa.array, measure(part.column("text")).T)], names=["row", *STATISTICS])


def statistics(rows: DataFrame) -> DataFrame:
    """The column ``row`` with the statistics of the column ``text``."""
    kind = rows.schema["row"].dataType.simpleString()
    return rows.select("row", "text").mapInArrow(_measured, f"row {kind}, " + ", ".join(f"{n} double" for n in STATISTICS))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules over text statistics; a score is the logistic function of the fulfilled rules' weights."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The score as an expression over columns named like the statistics."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            holds = [F.col(name) > at if above else F.col(name) <= at for name, above, at in conditions]
            total = total + F.when(reduce(Column.__and__, holds), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _tree(x: np.ndarray, edges: list[np.ndarray], bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> tuple[list, np.ndarray]:
    """One boosted regression tree: the paths to its nodes, and the step it takes for every row."""
    paths, step = [], np.zeros(len(x))

    def grow(rows: np.ndarray, path: tuple) -> None:
        g, h = slope[rows], curve[rows]
        best = (1e-3, -1, 0)
        if len(path) < depth:
            for f, cuts in enumerate(edges):
                left_g, left_h = (np.cumsum(np.bincount(bins[rows, f], v, len(cuts) + 1))[:-1] for v in (g, h))
                gain = left_g**2 / (left_h + 1) + (g.sum() - left_g)**2 / (h.sum() - left_h + 1) - g.sum()**2 / (h.sum() + 1)
                if len(cuts) and gain.max() > best[0]:
                    best = (gain.max(), f, int(gain.argmax()))
        if path:
            paths.append(path)
        if best[1] < 0:
            step[rows] = g.sum() / (h.sum() + 1)
            return
        _, f, cut = best
        right = bins[rows, f] > cut
        grow(rows[~right], (*path, (f, False, float(edges[f][cut]))))
        grow(rows[right], (*path, (f, True, float(edges[f][cut]))))

    grow(np.arange(len(x)), ())
    return paths, step


def _lasso(rules: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty on all weights but the intercept, by accelerated proximal steps."""
    x = np.hstack([np.ones((len(rules), 1)), rules])
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    w = ahead = np.zeros(x.shape[1])
    t = 1.0
    for _ in range(rounds):
        new = ahead - rate * x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(x)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        w, ahead = new, new + (before - 1) / t * (new - w)
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 24, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit the ensemble to labelled statistics. Without both labels the score is the share of label 1, or 0.5 without any."""
    if len(set(y.tolist())) < 2:
        share = min(max(float(np.mean(y)) if len(y) else 0.5, 0.01), 0.99)
        return RuleModel(float(np.log(share / (1 - share))), ())
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, 65)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(cuts, c, "left") for cuts, c in zip(edges, x.T, strict=True)], 1)
    found: dict[tuple, None] = {}
    margin = np.zeros(len(x))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        paths, step = _tree(x, edges, bins, y - p, p * (1 - p), depth)
        margin += 0.3 * step
        found.update(dict.fromkeys(paths))
    rules = list(found)
    if not rules:
        return fit_rules(x[:0], np.full(1, y.mean()), names)
    holds = np.stack([np.all([(x[:, f] > at) == above for f, above, at in rule], 0) for rule in rules], 1).astype(float)
    intercept, weights = _lasso(holds, y, penalty)
    kept = tuple((tuple((names[f], above, at) for f, above, at in rule), float(w)) for rule, w in zip(rules, weights, strict=True) if w)
    return RuleModel(intercept, kept)


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> RuleModel:
    """Learn from at most ``most`` labelled documents, those with the smallest hashed ids.

    ``labels`` has doc_id and quality (0 or 1); rows with a null in either are ignored.
    """
    sample = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("quality").alias("row"), "text")
    rows = statistics(labelled).toPandas()
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["row"].to_numpy(float), list(STATISTICS))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 up), input columns in a struct ``row``.

    Null and empty texts are scored like any others, by statistics of zero.
    """
    scored = statistics(docs.select(F.struct("*").alias("row"), "text")).select("row", model.score().alias("score"))
    return scored.select("row", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
