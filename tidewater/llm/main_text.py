"""The main text of web pages by a linear-chain conditional random field over their blocks.

A page is cut into leaf blocks, the stretches of text between block-level
tags. Every block is described by its ancestors' tag names and class words and
by its text's shape; neighbouring blocks tend to belong together, which the
field's transitions express. It is trained on pages whose main text is known,
and the Viterbi path says which blocks to keep.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Markup: comments and declarations, elements whose content is never text, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.I)
_WORDS = re.compile(r"[a-z]+")

#: Tags without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that don't end a block.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Tags that an opening tag of the same set ends.
_SIBLINGS = {tag: group for group in (frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"td", "th"}), frozenset({"tr"}), frozenset({"option"})) for tag in group}


@dataclass
class Block:
    """A leaf block: its text, the features of its ancestors, and how many of its characters are links."""

    text: str
    context: tuple[str, ...]
    linked: int


def page_blocks(page: str) -> list[Block]:
    """A page's leaf blocks in page order, references decoded and white space made single spaces. Empty ones are left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = [("", ())]
    pieces: list[str] = []
    linked, links = 0, 0

    def close() -> None:
        nonlocal linked
        if pieces:
            text = "".join(pieces)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                blocks.append(Block(text, stack[-1][1], linked))
            pieces.clear()
        linked = 0

    last = 0
    for m in _MARKUP.finditer(page):
        if m.start() > last:
            piece = page[last:m.start()]
            pieces.append(piece)
            linked += len(piece) if links else 0
        last = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in _INLINE:
            close()
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    links -= sum(t == "a" for t, _ in stack[depth:])
                    del stack[depth:]
                    break
        elif tag not in _VOID:
            if tag not in _INLINE:
                ended = _SIBLINGS.get(tag, frozenset())
                while stack[-1][0] in _INLINE or stack[-1][0] == "p" or stack[-1][0] in ended:
                    links -= stack.pop()[0] == "a"
            links += tag == "a"
            context = stack[-1][1]
            if tag not in _INLINE:
                names = " ".join("".join(x) for x in _NAMES.findall(m[4])).lower() if "=" in m[4] else ""
                context = tuple(dict.fromkeys((*context, f"<{tag}>", *_WORDS.findall(names))))
            stack.append((tag, context))
    if last < len(page):
        pieces.append(page[last:])
    close()
    return blocks


def features(block: Block) -> list[str]:
    """What the field sees of a block."""
    text, size = block.text, len(block.text)
    return [*block.context, f"size {min(int(math.log2(size)), 10)}", f"links {min(4, 5 * block.linked // size)}",
            f"ends {text[-1] if text[-1] in '.!?:,' else 'other'}", f"stops {min(3, text.count('. '))}",
            f"sign {'©' in text}"]


@dataclass
class PageField:
    """The trained field: how much each feature speaks for main text, and the transitions between other (0) and main (1)."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks, by Viterbi's algorithm."""
        (stay, enter), (leave, remain) = self.moves.tolist()
        other, main = 0.0, 0.0
        back: list[tuple[bool, bool]] = []
        for k, block in enumerate(blocks):
            score = self.bias + sum(self.weights.get(f, 0.0) for f in features(block))
            if k:
                from_main = (main + leave > other + stay, main + remain > other + enter)
                other, main = max(main + leave, other + stay), max(main + remain, other + enter) + score
                back.append(from_main)
            else:
                main = score
        label = main > other
        labels = [label] if blocks else []
        for from_main in reversed(back):
            label = from_main[label]
            labels.append(label)
        return labels[::-1]


def fit_field(pages: list[tuple[list[Block], list[bool]]], steps: int = 150, decay: float = 1e-3) -> PageField:
    """Maximise the labels' likelihood by forward and backward sums over all pages at once."""
    pages = [p for p in pages if p[0]]
    names: dict[str, int] = {}
    cells, used = [], []
    longest = max((len(b) for b, _ in pages), default=1)
    for p, (blocks, _) in enumerate(pages):
        for t, block in enumerate(blocks):
            own = [names.setdefault(f, len(names)) for f in features(block)]
            cells += [p * longest + t] * len(own)
            used += own
    cells, used = np.array(cells, np.int64), np.array(used, np.int64)
    size = (len(pages), longest)
    there, truth = np.zeros(size, bool), np.zeros(size)
    for p, (blocks, labels) in enumerate(pages):
        there[p, :len(blocks)], truth[p, :len(blocks)] = True, labels
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    w = np.zeros(len(names) + 5)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score = np.bincount(cells, w[used], size[0] * longest).reshape(size) + w[-5]
        emit, moves = np.stack([np.zeros(size), score], 2), w[-4:].reshape(2, 2)
        ahead, behind = np.zeros((*size, 2)), np.zeros((*size, 2))
        ahead[:, 0] = emit[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(there[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, 1) + emit[:, t], ahead[:, t - 1])
            u = longest - 1 - t
            behind[:, u] = np.where(there[:, u + 1, None], np.logaddexp.reduce(moves + (emit + behind)[:, u + 1, None, :], 2), 0)
        total = np.logaddexp.reduce(ahead[:, -1], 1)
        main = np.where(there, np.exp((ahead + behind)[:, :, 1] - total[:, None]), 0)
        joint = np.exp(ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope = truth - main
        g = np.concatenate([np.bincount(used, slope.ravel()[cells], len(names)), [slope.sum()], (seen - (joint * pairs[:, :, None, None]).sum((0, 1))).ravel()]) / max(1, len(pages)) - decay * w
        first += 0.1 * (g - first)
        second += 0.01 * (g * g - second)
        w += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return PageField({n: float(w[k]) for n, k in names.items()}, float(w[-5]), w[-4:].reshape(2, 2))


def train(labelled: DataFrame, most: int = 1_000) -> PageField:
    """Learn from at most ``most`` labelled pages: html, and main_text with blocks joined by empty lines."""
    pages = []
    for row in labelled.where("html is not null").select("html", "main_text").limit(most).collect():
        wanted = set((row["main_text"] or "").split("\n\n"))
        blocks = page_blocks(row["html"])
        pages.append((blocks, [b.text in wanted for b in blocks]))
    return fit_field(pages)


def extract_main_text(pages: DataFrame, field: PageField, keep: list[Column], page: str = "html") -> DataFrame:
    """The columns ``keep`` with text and n_chars: every page's main blocks in page order, joined by empty lines.

    Pages that are null, empty or without main text give an empty string. A
    page without markup is one block. Nothing is shortened.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for source in batch.column(batch.num_columns - 1):
                blocks = page_blocks(source.as_py() or "")
                out.append("\n\n".join(b.text for b, main in zip(blocks, field.main_blocks(blocks), strict=True) if main))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.string()), pa.array(list(map(len, out)), pa.int64())], names=[*batch.schema.names[:-1], "text", "n_chars"])

    rows = pages.select(*keep, F.col(page).alias("__page"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]) + ", text string, n_chars long"
    return rows.mapInArrow(run, schema)
