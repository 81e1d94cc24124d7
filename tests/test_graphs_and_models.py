"""Artist graph jobs against brute-force versions, and the models' held-out quality."""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators.graph import connected_components, pagerank
from tidewater.plans import tracks, tweets

ITEM = re.compile(r"'[^']*'|\"[^\"]*\"")


def credit_lists(spark, tables):
    rows = spark.read.parquet(f"{tables}/track_catalog.parquet").select("artists").collect()
    return [list(dict.fromkeys(m[1:-1] for m in ITEM.findall(r.artists))) for r in rows]


def brute_components(lists):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for items in lists:
        for a in items:
            parent.setdefault(a, a)
        for a in items[1:]:
            ra, rb = find(items[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


def brute_pagerank(lists, iterations=20, d=0.85):
    names = sorted({a for items in lists for a in items})
    index = {a: i for i, a in enumerate(names)}
    n = len(names)
    neighbours = [set() for _ in names]
    for items in lists:
        for a in items:
            for b in items:
                if a != b:
                    neighbours[index[a]].add(index[b])
    rank = np.full(n, 1.0 / n)
    for _ in range(iterations):
        dangling = sum(rank[i] for i in range(n) if not neighbours[i])
        new = np.full(n, (1 - d) / n + d * dangling / n)
        for i in range(n):
            for j in neighbours[i]:
                new[j] += d * rank[i] / len(neighbours[i])
        rank = new
    return dict(zip(names, rank))


def test_components_match_union_find(spark, tables):
    got = {r.artist: (r.component, r.size) for r in tracks.artist_collaboration_components(spark, tables).collect()}
    assert got == brute_components(credit_lists(spark, tables))


def test_components_on_a_long_chain(spark):
    edges = spark.createDataFrame([(str(i).zfill(3), str(i + 1).zfill(3)) for i in range(60)], "src string, dst string")
    vertices = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    lonely = spark.createDataFrame([("zz",)], "id string")
    got = {r.id: r.component for r in connected_components(vertices.union(lonely), edges).collect()}
    assert set(got.values()) == {"000", "zz"} and len(got) == 62


def test_pagerank_matches_brute_force(spark, tables):
    got = {r.artist: r.rank for r in tracks.artist_rank(spark, tables).collect()}
    want = brute_pagerank(credit_lists(spark, tables))
    assert set(got) == set(want)
    assert all(math.isclose(got[a], want[a], rel_tol=1e-9, abs_tol=1e-12) for a in want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_pagerank_small_graph_with_isolated_vertex(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    vertices = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "id string")
    got = {r.id: r.rank for r in pagerank(vertices, edges, 20).collect()}
    want = brute_pagerank([["a", "b"], ["b", "c"], ["d"]])
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_language_classifier_holds_out_and_is_accurate(spark, tables):
    rows = tweets.tweet_language_classifier(spark, tables).collect()
    assert rows and all(r.id % 5 == 0 for r in rows)
    assert len({r.id for r in rows}) == len(rows)
    assert sum(r.lang == r.predicted for r in rows) / len(rows) >= 0.85


def test_popularity_model_error(spark, tables):
    rows = tracks.track_popularity_model(spark, tables).collect()
    assert rows and all(r.id[-1].isdigit() and 0 <= r.predicted <= 100 for r in rows)
    rmse = math.sqrt(sum((r.popularity - r.predicted) ** 2 for r in rows) / len(rows))
    assert rmse <= 8.0
