"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, from both ends at once, and
gives every byte position a probability for each language; a document's
probabilities are their mean over all its positions. It is trained in numpy by
backpropagation through time on a bounded sample of labelled windows. Gates
use x / (1 + |x|), which is much cheaper than the exponential and bends alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import slices, text_bytes

WINDOW = 48
HIDDEN = 8
#: Windows that run through the network together.
BATCH = 2048
#: Result for texts without a letter.
UNKNOWN = "und"


def _bend(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place."""
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=x)


@dataclass
class ByteNetwork:
    """Weights of the network: per direction, tables from a byte to the inputs of the three gates, and recurrent matrices."""

    languages: list[str]
    tables: np.ndarray  # direction, gate, byte, hidden
    recurrent: np.ndarray  # direction, gate, hidden, hidden
    out: np.ndarray  # 2 * hidden, languages
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        """A network with small random weights."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.4).astype(np.float32)
        return cls(languages, draw(2, 3, 256, HIDDEN), draw(2, 3, HIDDEN, HIDDEN), draw(2 * HIDDEN, len(languages)), np.zeros(len(languages), np.float32))

    def weights(self) -> list[np.ndarray]:
        """All trained arrays."""
        return [self.tables, self.recurrent, self.out, self.bias]

    def states(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states for bytes ``x`` (position, window): position, window, 2 * hidden. ``trace`` gets each step's gates."""
        states = np.zeros((*x.shape, 2 * HIDDEN), np.float32)
        for d in (0, 1):
            (tu, tr, tc), (ru, rr, rc) = self.tables[d], self.recurrent[d]
            h = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t in range(len(x)) if d == 0 else reversed(range(len(x))):
                update = h @ ru
                update += tu.take(x[t], 0)
                _bend(update)
                reset = h @ rr
                reset += tr.take(x[t], 0)
                _bend(reset)
                reset += 1
                reset *= 0.5
                gated = reset * h
                new = gated @ rc
                new += tc.take(x[t], 0)
                _bend(new)
                before = h
                update += 1
                update *= 0.5
                h = new - before
                h *= update
                h += before
                states[t, :, d * HIDDEN:(d + 1) * HIDDEN] = h
                if trace is not None:
                    trace.append((d, t, before, update, reset, new))
        return states

    def probabilities(self, x: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every position, and the hidden states."""
        states = self.states(x, trace)
        logits = states.reshape(-1, 2 * HIDDEN) @ self.out
        logits += self.bias
        np.exp(logits, out=logits)
        logits /= logits @ np.ones((logits.shape[1], 1), np.float32)
        return logits.reshape(*x.shape, -1), states


def gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross entropy over all positions and its gradients, by backpropagation through time."""
    trace: list = []
    p, states = net.probabilities(x, trace)
    positions = x.size
    loss = -float(np.log(np.take_along_axis(p, y[None, :, None], 2) + 1e-9).mean())
    p[:, np.arange(len(y)), y] -= 1
    p /= positions
    flat = p.reshape(positions, -1)
    grads = [np.zeros_like(w) for w in net.weights()]
    grads[2][:] = states.reshape(positions, -1).T @ flat
    grads[3][:] = flat.sum(0)
    into = (flat @ net.out.T).reshape(states.shape)
    later = np.zeros((x.shape[1], HIDDEN), np.float32)
    direction = 1
    for d, t, before, update, reset, new in reversed(trace):
        if d != direction:
            direction, later = d, np.zeros_like(later)
        dh = into[t, :, d * HIDDEN:(d + 1) * HIDDEN] + later
        # The slope of x / (1 + |x|) at a value v is (1 - |v|) squared; gates are rescaled to 0..1.
        d_new = dh * update * (1 - np.abs(new)) ** 2
        d_update = dh * (new - before) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
        d_gated = d_new @ net.recurrent[d, 2].T
        d_reset = d_gated * before * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
        later = dh * (1 - update) + d_gated * reset + d_update @ net.recurrent[d, 0].T + d_reset @ net.recurrent[d, 1].T
        for gate, (inner, source) in enumerate(((d_update, before), (d_reset, before), (d_new, reset * before))):
            grads[1][d, gate] += source.T @ inner
            np.add.at(grads[0][d, gate], x[t], inner)
    return loss, grads


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 500, batch: int = 256, seed: int = 7) -> ByteNetwork:
    """Train on byte windows (window, position) with the index of each one's language, by Adam."""
    net, rng = ByteNetwork.fresh(languages, seed), np.random.default_rng(seed)
    first, second = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(windows), batch)
        _, grads = gradients(net, windows[rows].T, labels[rows])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(net.weights(), grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def _cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over all bytes of all rows (window, position), each one's row and length; the last of a row is filled with zeros."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), count)
    inner = (np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    length = np.minimum(WINDOW, sizes[rows] - inner)
    place = np.arange(WINDOW)
    index = np.minimum((offsets[:-1][rows] + inner)[:, None] + place, max(len(data) - 1, 0))
    return np.where(place < length[:, None], data[index], 0).astype(np.uint8), rows, length


def train(docs: DataFrame, most: int = 4_000, windows: int = 4) -> ByteNetwork | None:
    """Learn from about ``most`` different texts with lang, as many of each language as there are, up to an even share.

    Of each language those with the smallest hashes count; what rare languages
    leave of their share goes to the others. Each text gives up to ``windows``
    windows, spread evenly over it. None without any labelled text.
    """
    known = docs.where("lang is not null and text is not null and text != ''").select("text", "lang")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()
    if not sizes:
        return None
    # Hashes spread evenly, so a text's hash says about which place it has among its language's texts.
    place = (F.xxhash64("text") / 2.0**64 + 0.5) * F.col("texts")
    placed = known.join(F.broadcast(docs.sparkSession.createDataFrame(sizes, "lang string, texts long")), "lang").withColumn("place", place)
    size = F.length("text")
    spread = F.transform(F.sequence(F.lit(0), F.lit(windows - 1)), lambda k: F.substring(
        F.col("text"), (F.greatest(size - WINDOW, F.lit(0)) * k / max(windows - 1, 1)).cast("int") + 1, F.lit(WINDOW)))
    # Twice the sample is enough even for a single language; copies are then few to compare.
    different = placed.where(F.col("place") < 2 * most).select("lang", "place", spread.alias("parts")).distinct()
    rows = different.orderBy("place", "lang").limit(max(most, 20 * len(sizes))).collect()
    languages = sorted({r["lang"] for r in rows})
    texts = [(part, languages.index(r["lang"])) for r in rows for part in dict.fromkeys(r["parts"])]
    data, offsets = text_bytes(pa.array([t for t, _ in texts]))
    cut, own, length = _cut(data, offsets)
    full = length >= min(WINDOW // 2, length.max())
    return train_network(cut[full], np.array([k for _, k in texts])[own[full]], languages)


def _predict(net: ByteNetwork):
    """Arrow task: language and pooled probability of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(net.languages, object)
        for batch in batches:
            for part in slices(batch, "text", WINDOW * BATCH * 4):
                data, offsets = text_bytes(part.column("text"))
                x, rows, length = _cut(data, offsets)
                pooled = np.zeros((part.num_rows, len(names)))
                for a in range(0, len(x), BATCH):
                    p, _ = net.probabilities(np.ascontiguousarray(x[a:a + BATCH].T))
                    p *= (np.arange(WINDOW)[:, None] < length[a:a + BATCH])[:, :, None]
                    np.add.at(pooled, rows[a:a + BATCH], p.sum(0))
                pooled /= np.maximum(np.diff(offsets), 1)[:, None]
                best = pooled.argmax(1)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in part.schema.names if c != "text"), pa.array(names[best], pa.string()), pa.array(np.clip(pooled.max(1), 0, 1))], names=[*(c for c in part.schema.names if c != "text"), "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, net: ByteNetwork | None, keep: list[Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` with lang_pred and score (0 to 1) of every whole text.

    Texts that are null or have no letter give ``und`` with score 0, and so does every text without a network.
    """
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if net is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(*keep, has_letter.alias("has_letter"), F.when(has_letter, F.col(text)).alias("text"))
    kept = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", lang_pred string, score double"
    found = rows.mapInArrow(_predict(net), schema)
    return found.select(*[f.name for f in kept if f.name != "has_letter"],
                        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))
