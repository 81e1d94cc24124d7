"""Ranked search against scoring every document for every item in Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tidewater.llm import lexical_search


def best(docs, items, most=10):
    """The contracted scores by brute force, from (id, text) rows."""
    def terms(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    number, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    result = []
    for item, text in sorted(set(items), key=str):
        scores = []
        for doc, c in counted:
            m = 10 + 90 * c.total() * number // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        result += [(item, rank + 1, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scores)[:most])]
    return sorted(result, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_scoring_everything(spark, data_root, folder):
    docs, items = (spark.read.parquet(f"{data_root}/{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = lexical_search.search(docs.repartition(5), items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    wanted = best([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(map(tuple, found.collect()), key=str) == wanted


def test_odd_items_and_documents(spark):
    # Made-up texts: items with over 63 terms, none or unknown ones; ties, repeated rows, missing ids and one very long document.
    many = " ".join(f"t{i}" for i in range(150))
    docs = [(i, f"t{i % 150} t{i % 7} A a {'x ' * (i % 5)}") for i in range(600)] + [(None, "t1 t2"), (700, None), (701, ""), (5, "t5"), (5, "t5"), (800, "long t149 " * 50000)]
    items = [(1, many), (2, "a"), (3, ""), (4, None), (5, "nowhere"), (6, "T5, t5; t1-é"), (6, "T5, t5; t1-é"), (None, "t2")]
    frames = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item_id int, score int"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search(*frames).collect()), key=str) == best(docs, items)
    assert lexical_search.search(frames[0].limit(0), frames[1]).count() == 0
    assert lexical_search.search(frames[0], frames[1].limit(0)).count() == 0


def test_more_items_than_one_pass_takes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    docs, items = [(i, f"w{i} w{i // 2}") for i in range(20)], [(i, f"w{i}") for i in range(10)]
    frames = [spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    assert sorted(map(tuple, lexical_search.search(*frames).collect()), key=str) == best(docs, items)
