"""Graph algorithms over edge DataFrames: connected components and PageRank.

Both iterate declarative DataFrame steps (join, group, aggregate). Each
iteration's state is checkpointed to the session's shared checkpoint
directory, so lineage stays short and a lost executor only costs the
current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpointed as _reliable


def symmetric(edges: DataFrame) -> DataFrame:
    """Both directions of every edge (src, dst), self-loops and repeats removed."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Each round takes the minimum label over a vertex and its neighbours, then
    jumps each label to its own label (pointer jumping), which shortens
    long chains quickly. Labels only decrease and always name a vertex of
    the same component, so the fixpoint is the component minimum.
    Returns (id, component).
    """
    links = symmetric(edges)
    links = _reliable(links)
    labels = _reliable(vertices.select(F.col("id"), F.col("id").alias("label")).distinct())
    for _ in range(max_iterations):
        offered = links.join(labels, links["src"] == labels["id"]).select(
            F.col("dst").alias("id"), F.col("label").alias("offer"))
        best = (labels.join(offered.groupBy("id").agg(F.min("offer").alias("offer")), "id", "left")
                .select("id", F.col("label").alias("old"),
                        F.least("label", F.coalesce("offer", "label")).alias("label")))
        hop = best.select(F.col("id").alias("via"), F.col("label").alias("hop_label"))
        # The round's starting label rides along, so checking for change needs no further join.
        jumped = _reliable(best.join(hop, best["label"] == hop["via"], "left")
                           .select("id", "old", F.least("label", F.coalesce("hop_label", "label")).alias("label")))
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not converge in {max_iterations} rounds")


def pagerank(vertices: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank on an undirected, unweighted graph, exactly ``iterations`` updates.

    new rank(v) = (1-d)/N + d * (sum over neighbours u of rank(u)/degree(u) + D/N),
    where D is the rank held by vertices without neighbours (spread evenly,
    so ranks keep summing to 1). Vertices without neighbours all start at
    1/N and receive the same update, so they always share one rank r and
    D = (their number) * r follows a scalar recurrence; it is tracked on the
    driver instead of being summed by an extra job every round.
    Returns (id, rank).
    """
    links = _reliable(symmetric(edges))
    degree = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    nodes = _reliable(vertices.select("id").distinct().join(degree, "id", "left").fillna(0, ["degree"]))
    counts = nodes.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("degree") == 0, 1)).alias("isolated")).first()
    n, isolated = counts["n"], counts["isolated"]
    ranks = nodes.select("id", "degree", F.lit(1.0 / n).alias("rank"))
    isolated_rank = 1.0 / n
    for _ in range(iterations):
        dangling = isolated * isolated_rank
        share = ranks.where(F.col("degree") > 0).select(
            F.col("id").alias("src"), (F.col("rank") / F.col("degree")).alias("share"))
        received = links.join(share, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("received"))
        ranks = _reliable(ranks.join(received, "id", "left").select(
            "id", "degree",
            (F.lit((1.0 - damping) / n)
             + F.lit(damping) * (F.coalesce("received", F.lit(0.0)) + F.lit(dangling / n))).alias("rank")))
        isolated_rank = (1.0 - damping) / n + damping * dangling / n
    return ranks.select("id", "rank")
