"""Groups with hundreds of near copies, some of which hang on by a single link, against comparing all pairs."""

from __future__ import annotations

import os
import random
from contextlib import contextmanager
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import near_duplicates
from tidewater.session import scratch_path, shared_dir


def components(texts, n, similarity):
    """Every text's smallest linked index, by comparing all pairs."""
    sets = [frozenset(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) for w in map(str.split, texts)]
    of = list(range(len(texts)))

    def root(i):
        while of[i] != i:
            of[i] = i = of[of[i]]
        return i

    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both * 1000 >= round(similarity * 1000) * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            of[high] = low
    return [root(i) for i in range(len(texts))], [len(s) for s in sets]


@pytest.mark.parametrize("seed", [1])
def test_large_group_equals_all_pairs(spark, seed):
    # Made-up texts: one text in 500 slightly edited copies, chains that lead away from it, and a crowd that shares half a text.
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))

    def edited(words, n):
        words = list(words)
        for k in rng.sample(range(len(words)), n):
            words[k] = word()
        return words

    base = [word() for _ in range(300)]
    texts = [edited(base, rng.choice([1, 2, 3, 4])) for _ in range(500)]
    for _ in range(40):
        link = rng.choice(texts[:500])
        for _ in range(2):
            link = edited(link, 7)
            texts.append(link)
    texts += [base[:150] + [word() for _ in range(150)] for _ in range(120)]
    rng.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    wanted, sizes = components(texts, 3, 0.85)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, set string")
    rows = sorted(near_duplicates.near_duplicate_groups(docs, 0.85, 3).collect())
    assert [r.n_shingles for r in rows] == sizes
    assert [r.component_id for r in rows] == wanted
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def near_copies(spark, n):
    """Made-up texts: one text in ``n`` copies, each with another word replaced."""
    base = [f"w{k}" for k in range(n)]
    return spark.createDataFrame([(i, " ".join([*base[:i], "other", *base[i + 1:]])) for i in range(n)], "doc_id long, text string")


def test_copies_linked_with_their_centre_are_not_compared_again(spark, monkeypatch):
    made = []

    @contextmanager
    def lasting_paths(spark):
        def name(label):
            made.append((label, scratch_path(spark, label)))
            return made[-1][1]
        yield name

    monkeypatch.setattr(near_duplicates, "passing_paths", lasting_paths)
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(near_copies(spark, 400)).collect()} == {0}
    rows = [(label, spark.read.schema("set long").parquet(path).count()) for label, path in made if label in ("nodes", "others")]
    # The first nodes hold all copies; then nobody is left to compare.
    assert [n for label, n in rows if label == "others"] == [0]
    assert [n for label, n in rows if label == "nodes"][1:] == [0]


def test_a_few_hundred_sets_are_compared_without_branching(spark, monkeypatch):
    # Made-up texts: 200 share most of their words, and the first of every ten is nearly repeated by the second.
    labels = []

    @contextmanager
    def noted_paths(spark):
        def name(label):
            labels.append(label)
            return scratch_path(spark, label)
        yield name

    monkeypatch.setattr(near_duplicates, "passing_paths", noted_paths)
    shared = [f"s{k}" for k in range(300)]
    texts = [shared + [f"w{i - (i % 10 == 1)}x{k}" for k in range(45)] + ["end"] * (i % 10 == 1) for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(docs, 0.85, 3).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - (i % 10 == 1) for i in range(200)}
    assert "others" not in labels


@pytest.mark.parametrize("joined", [[], [0, 3]])
def test_a_node_returns_only_links_that_connect_it(joined):
    sets = [range(100), range(1, 101), range(2, 102), range(3, 103), range(500, 600), range(501, 601), range(900, 950)]
    blobs = [np.array(s, "<u8").view(np.uint8).reshape(-1, 8)[:, :near_duplicates.WIDTH].tobytes() for s in sets]
    node = pa.table({"set": list(range(7)), "members": blobs, "joined": [k in joined for k in range(7)]})
    links = [tuple(row.values()) for row in near_duplicates._links_within(0.9)(node).to_pylist()]
    of = list(range(7))
    for a, b in [*links, *[(joined[0], k) for k in joined[1:]]]:
        of = [of[a] if x == of[b] else x for x in of]
    assert [of.index(x) for x in of] == [0, 0, 0, 0, 4, 4, 6]
    assert len(links) == 4 - len(joined[1:])


def test_only_what_the_result_reads_stays_on_disk(spark):
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    groups = near_duplicates.near_duplicate_groups(near_copies(spark, 60))
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(shared_dir(spark).removeprefix("file:"))) - before}
    assert not left & {"fingerprints", "nodes", "pairs", "members"}
    assert groups.count() == 60
