"""Phrases against counting every run of words in Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewater.llm import phrases


def strongest(rows, least, most):
    """The contracted result by brute force, from (text, lang) rows."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        found = [p for p in f if len(p) > 1 and f[p] >= least]
        longer = defaultdict(int)
        for p in found:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], f[p])
        kept = []
        for p in found:
            if 100 * longer[p] >= 80 * f[p]:
                continue
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, text.decode(), -a, l, r, totals[lang], -score) for i, (score, a, text, l, r) in enumerate(sorted(kept)[:most])]
    return sorted(result)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_counting_every_run(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    found = phrases.collocations(docs)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == strongest([(r.text, r.lang) for r in docs.collect()], 30, 2000)


def test_odd_texts(spark):
    # Made-up texts: null and empty ones, overlapping repeats, one very long text, clashing column names, ties at the limit.
    rows = [(None, "x"), ("", None), ("A b a B a b. a b", None), ("ab ab ab ab", "x"), ("é\tÉ é É, é É", "x"), ("p q; r s; t u; " * 3, "y"), ("long run of words " * 30000, "x")]
    docs = spark.createDataFrame([(*r, 1, 2, "w") for r in rows], "text string, lang string, key int, n int, words string")
    found = phrases.collocations(docs, least=2, most=2)
    assert sorted(map(tuple, found.collect())) == strongest(rows, 2, 2)
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("small", [0, 50, 5000])
def test_quicksort_counts_prefixes(monkeypatch, small):
    monkeypatch.setattr(phrases, "SMALL", small)
    rng = np.random.default_rng(2)
    suffixes, number = rng.integers(0, 5, (3000, 4)).astype(np.uint64), rng.integers(1, 4, 3000)
    suffixes[(suffixes == 0).cumsum(1) > 0] = 0
    wanted = Counter()
    for row, n in zip(suffixes.tolist(), number.tolist(), strict=True):
        for size in range(1, 5):
            if row[size - 1]:
                wanted[tuple(row[:size])] += n
    found = {tuple(suffixes[row, :size].tolist()): n for row, size, n in phrases.sort_suffixes(suffixes, number, 40)}
    assert found == {p: n for p, n in wanted.items() if n >= 40}
