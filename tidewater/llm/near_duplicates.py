"""Groups of near-duplicate documents by a chosen-path set similarity join.

A document is its set of distinct word shingles, and two documents are linked
when their sets' Jaccard similarity reaches a threshold. The join follows the
chosen-path method: minwise tokens stand for the sets, every tree branches a
document by a few selected tokens, documents that end in the same small node
are compared exhaustively, and independent trees repeat this until a pair at
the threshold is missed with negligible probability. Candidates are confirmed
on the full sets.

A node of a few hundred documents is compared in one task, which returns no
more links than connect them: near copies have many more.

A node that is larger still holds many near copies of one text. Comparing all its
pairs would cost the square of its size, so each of its documents is compared
with the node's most central ones, and branches on by the tokens in which it
differs from the centre: two documents that are alike but not like the centre
share such tokens. Many nodes of different trees have the same centre, so this
is done once per document and centre, and linked centres count as one.
Documents that are linked with the centre are in its group already: they are
never compared with each other again, only with those that are not. Equal sets count once throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.filters import hash_filter, places, unpacked
from tidewater.llm.words import hash_words, mix, shingles, slices
from tidewater.operators.graph import connected_components
from tidewater.session import passing_paths, scratch_path

#: Minwise tokens per document.
TOKENS = 128
#: Levels at which every tree branches before its nodes are looked at.
DEPTH = 4
#: Pairs of nodes of up to this many sets are listed and confirmed one by one.
NODE_SIZE = 48
#: Nodes of up to this many sets, with up to this many shingles in all, are compared by one task; larger ones get centres and branch on.
WHOLE_SIZE, WHOLE_SHINGLES = 256, 1 << 22
#: Bytes a shingle takes in a stored set.
WIDTH = 5

_FACTORS = np.random.default_rng(5).integers(1, 2**31, TOKENS).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def trees_for(similarity: float, miss: float = 1e-6) -> int:
    """Number of trees after which a pair at ``similarity`` shares no node with probability ``miss`` at most."""
    second = 1 / similarity - 1
    meets = 1.0
    for _ in range(DEPTH):
        child = similarity * meets
        meets = (1 - second) * child + second * (1 - (1 - child) ** 2)
    return math.ceil(math.log(miss) / math.log(1 - meets))


def _nodes(tokens: np.ndarray, trees: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tree nodes in which documents end, and their rows.

    A node chooses one token position for all documents in it, and a second
    one as often as makes 1 / similarity on average, by its own key alone.
    """
    rows = np.tile(np.arange(len(tokens)), trees)
    keys = np.repeat(mix(np.arange(1, trees + 1).astype(np.uint64)), len(tokens))
    second = np.uint64(int((1 / similarity - 1) * 2**32))
    for _ in range(DEPTH):
        twice = np.flatnonzero((keys >> np.uint64(32)) < second)
        choice = np.concatenate([mix(keys + np.uint64(1)), mix(keys[twice] + np.uint64(2))])
        rows, keys = np.concatenate([rows, rows[twice]]), np.concatenate([keys, keys[twice]])
        place = (choice % np.uint64(TOKENS)).astype(np.int64)
        keys = mix(keys * np.uint64(3) + choice + tokens[rows, place])
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
    return keys[new], rows[new]


def _first_ones(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the first occurrences of each row's different hashes."""
    order = np.lexsort((hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (rows[order][1:] != rows[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    return order[new]


def _blobs(parts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose row i is the bytes of ``parts`` from ``ends[i]`` to ``ends[i + 1]``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(parts))])


def _fingerprints(trees: int, n: int, similarity: float):
    """Arrow task: one row per document with its set, the set's key, minwise tokens and tree nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, begin, _, _ = hash_words(part.column("text"))
                found, rows = shingles(words, begin, n)
                # One sort makes sets: rows in the high bits, then the shingle's hash in WIDTH bytes.
                low = np.uint64(8 * WIDTH)
                packed = np.sort((rows.astype(np.uint64) << low) | (found >> (np.uint64(64) - low)))
                sizes = np.bincount(rows[_first_ones(rows, found)], minlength=part.num_rows)
                if len(packed):
                    packed = packed[np.append(True, packed[1:] != packed[:-1])]
                hashes, rows = packed & ((np.uint64(1) << low) - np.uint64(1)), (packed >> low).astype(np.int64)
                ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
                full = np.flatnonzero(np.diff(ends))
                tokens = np.zeros((part.num_rows, TOKENS), np.uint32)
                keys = np.zeros(part.num_rows, np.uint64)
                node_keys, node_rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
                if len(full):
                    mixed = mix(hashes)
                    keys[full] = mix(np.add.reduceat(mixed, ends[full]))
                    short = (mixed >> np.uint64(32)).astype(np.uint32)
                    scaled = np.empty_like(short)
                    for k, factor in enumerate(_FACTORS):
                        np.multiply(short, factor, out=scaled)
                        tokens[full, k] = np.minimum.reduceat(scaled, ends[full])
                    node_keys, node_rows = _nodes(tokens[full], trees, similarity)
                counts = np.zeros(part.num_rows, np.int64)
                counts[full] = np.bincount(node_rows, minlength=len(full))
                small = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH]
                bits = np.packbits((mix(tokens.astype(np.uint64)) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc"), pa.array(sizes), pa.array(keys.view(np.int64)), _blobs(small, ends * WIDTH),
                    _blobs(tokens, np.arange(part.num_rows + 1) * 4 * TOKENS), pa.array(bits[:, 0]), pa.array(bits[:, 1]),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(node_keys.view(np.int64)))],
                    names=["doc", "n_shingles", "set", "members", "tokens", "bits0", "bits1", "nodes"])
    return run


@cache
def branches_for(similarity: float, miss: float = 1e-6, meets: int = 4) -> tuple[int, ...]:
    """By how many of its tokens that differ from the centre's a set branches, for every number of such tokens.

    Two sets at ``similarity`` differ in a binomial number t of tokens. If d
    tokens of one and no more of the other differ from the centre's, at least
    d - t of all these d + t are common. Branching by those that rank lowest,
    the two meet in ``meets`` nodes but with probability ``miss``. Where no
    number is enough, all d are taken.
    """
    t = np.arange(TOKENS + 1)
    chance = np.array([math.comb(TOKENS, k) * (1 - similarity) ** k * similarity ** (TOKENS - k) for k in t.tolist()])
    numbers = []
    for d in range(TOKENS + 1):
        common = np.clip((d - t) / np.maximum(d + t, 1), 0, 1)
        fewer = (float(chance @ sum(math.comb(k, i) * common**i * (1 - common) ** (k - i) for i in range(meets))) for k in range(meets, d))
        numbers.append(next((k for k, p in enumerate(fewer, meets) if p <= miss), d))
    return tuple(numbers)


def _branch_on(most: tuple[int, ...], known: np.ndarray | None = None):
    """Arrow task: for each document and centre the next nodes, by ``most[d]`` of the d tokens that differ from the centre's.

    With a filter of nodes, only nodes that may be in it are returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if known is None else unpacked(known)
        for batch in batches:
            for part in (batch.slice(k, 2048) for k in range(0, batch.num_rows, 2048)):
                own, centre = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint32).reshape(-1, TOKENS) for c in ("tokens", "centre"))
                path = part.column("path").to_numpy().view(np.uint64)
                rank = mix(own.astype(np.uint64) + (np.arange(TOKENS).astype(np.uint64) << np.uint64(32)) + path[:, None] * np.uint64(5))
                rank[own == centre] = np.uint64(2**64 - 1)
                rank.sort(axis=1)
                number = np.array(most)[np.count_nonzero(own != centre, axis=1)]
                rows, place = np.nonzero(np.arange(TOKENS) < number[:, None])
                # Low ranks were chosen; mixed again, nodes fill a filter evenly.
                node = mix(rank[rows, place])
                if wanted is not None:
                    met = wanted[places(node)]
                    rows, node = rows[met], node[met]
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), *(part.column(c).take(pa.array(rows)) for c in _SKETCH)], names=["node", *_SKETCH])
    return run


#: What goes with a set into its nodes; joined sets of a node are linked with each other already.
_SKETCH = ["set", "n_shingles", "bits0", "bits1", "copies", "joined"]
_NODES = "node long, set long, n_shingles long, bits0 long, bits1 long, copies long, joined boolean"


def _numbers(blob: bytes) -> np.ndarray:
    """The shingle hashes of stored sets."""
    wide = np.zeros((len(blob) // WIDTH, 8), np.uint8)
    wide[:, :WIDTH] = np.frombuffer(blob, np.uint8).reshape(-1, WIDTH)
    return wide.view("<u8").ravel()


def _confirm(similarity: float):
    """Arrow task: keeps the pairs whose full sets are similar enough."""
    per_mille = round(similarity * 1000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("members_a"), batch.column("members_b"), strict=True):
                both = np.sort(_numbers(a.as_py() + b.as_py()))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(1000 * shared >= per_mille * (len(both) - shared))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))
    return run


def _links_within(similarity: float):
    """Arrow task for one node: links (src, dst) that connect all its similar sets, fewer than it has sets.

    Every set is compared with all others, except those that are in the largest group already.
    """
    per_mille = round(similarity * 1000)

    def run(node: pa.Table) -> pa.Table:
        members, keys, joined = (node.column(c).to_pylist() for c in ("members", "set", "joined"))
        sizes = np.array([len(m) // WIDTH for m in members])
        starts = np.cumsum(sizes) - sizes
        _, shingle, holders = np.unique(_numbers(b"".join(members)), return_inverse=True, return_counts=True)
        group, links = np.arange(len(keys)), []

        def link(k: int) -> None:
            own = np.zeros(len(holders), bool)
            own[shingle[starts[k]:starts[k] + sizes[k]]] = True
            shared = np.add.reduceat(own[shingle], starts, dtype=np.int64)
            like = np.flatnonzero(1000 * shared >= per_mille * (sizes + sizes[k] - shared))
            for other in like[np.unique(group[like], return_index=True)[1]]:
                if group[other] != group[k]:
                    links.append((keys[k], keys[other]))
                    group[group == group[other]] = group[k]

        if any(joined):
            main = joined.index(True)
            group[np.array(joined)] = main
        else:
            # The set with most of the shingles that most sets have, and fewest others.
            main = int(np.argmax(np.add.reduceat(2 * holders[shingle] - len(keys), starts)))
            link(main)
        for k in range(len(keys)):
            if group[k] != group[main]:
                link(k)
        return pa.table([pa.array([pair[end] for pair in links], pa.int64()) for end in (0, 1)], names=["src", "dst"])
    return run


def _known_sets(packed: np.ndarray):
    """Arrow task: rows whose set may be in a filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unpacked(packed)
        for batch in batches:
            yield batch.filter(pa.array(known[places(batch.column("set").to_numpy().view(np.uint64))]))
    return run


def _of_sets(prints: DataFrame, wanted: DataFrame, *columns: str) -> DataFrame:
    """Columns of the sets in ``wanted``, one row each. Rows of other sets are left out before anything is shuffled."""
    rows = prints.where("n_shingles > 0").select("set", *columns)
    found = rows.mapInArrow(_known_sets(hash_filter(wanted, "set")), rows.schema)
    return found.join(wanted, "set", "left_semi").dropDuplicates(["set"])


def _pairs_in_small_nodes(nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs that share a small node, aren't joined and agree in about as many token bits as similar sets do."""
    # A bit differs with probability (1 - similarity) / 2; six standard deviations more are let through.
    expected = TOKENS * (1 - similarity) / 2
    most = math.ceil(expected + 6 * math.sqrt(expected * (1 + similarity) / 2))
    a = nodes.select("node", F.col("set").alias("src"), F.col("bits0").alias("a0"), F.col("bits1").alias("a1"), F.col("joined").alias("a"))
    b = nodes.select("node", F.col("set").alias("dst"), F.col("bits0").alias("b0"), F.col("bits1").alias("b1"), F.col("joined").alias("b"))
    near = F.bit_count(F.col("a0").bitwiseXOR(F.col("b0"))) + F.bit_count(F.col("a1").bitwiseXOR(F.col("b1"))) <= most
    return a.join(b, (a["node"] == b["node"]) & (a["src"] < b["dst"]) & ~(F.col("a") & F.col("b")) & near).select("src", "dst")


def _similar(pairs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """The pairs (src, dst) whose full sets, in ``members``, are similar enough."""
    a, b = (members.select(F.col("set").alias(end), F.col("members").alias(name)) for end, name in (("src", "members_a"), ("dst", "members_b")))
    return pairs.join(a, "src").join(b, "dst").mapInArrow(_confirm(similarity), "src long, dst long")


def _merged_centres(led: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets with one centre for every group of linked centres, the one that most sets have; sets of that group are joined."""
    of_near, of_set = (groups.select(F.col("id").alias(end), F.col("component").alias(name)) for end, name in (("near", "path"), ("set", "group")))
    placed = (led.drop("path").join(of_near, "near", "left").withColumn("path", F.coalesce("path", "near"))
              .join(of_set, "set", "left").withColumn("joined", F.coalesce("group", "set") == F.col("path")))
    centres = placed.groupBy("path", "near").agg(F.count(F.lit(1)).alias("n")).groupBy("path").agg(F.max(F.struct("n", "near"))["near"].alias("near"))
    return placed.select("path", *_SKETCH).distinct().join(centres, "path")


def similar_sets(prints: DataFrame, copies: DataFrame, similarity: float, new_path: Callable[[str], str]) -> DataFrame:
    """Pairs (src, dst) of set keys that connect all groups of similar sets.

    ``prints`` has one row per document, ``copies`` one per distinct set: set
    and how many documents have it. The result reads files at paths that
    ``new_path`` gives for labels.
    """
    spark = prints.sparkSession

    def stored(rows: DataFrame, label: str) -> DataFrame:
        path = new_path(label)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    found: DataFrame | None = None
    linked: DataFrame | None = None
    sets = prints.where("n_shingles > 0").select("set", "n_shingles", "bits0", "bits1", "nodes").dropDuplicates(["set"])
    nodes = sets.join(copies.select("set", "copies"), "set").withColumn("joined", F.lit(False)).select(F.explode("nodes").alias("node"), *_SKETCH)
    known: DataFrame | None = None
    while True:
        # Sets that are all joined have nothing left to find.
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles"), F.min("joined").alias("done")).where("size > 1 and not done")
        whole = (F.col("size") <= WHOLE_SIZE) & (F.col("shingles") <= WHOLE_SHINGLES)
        kinds = sizes.select("node", F.when(F.col("size") <= NODE_SIZE, "small").when(whole, "whole").otherwise("large").alias("kind"))
        path = new_path("nodes")
        nodes.join(kinds, "node").write.partitionBy("kind").parquet(path)
        shared = spark.read.schema(f"{_NODES}, kind string").parquet(path)
        pairs = stored(_pairs_in_small_nodes(shared.where("kind = 'small'"), similarity).distinct(), "pairs")
        found = pairs if found is None else found.union(pairs)
        left = {row["kind"] for row in shared.where("kind != 'small'").select("kind").distinct().collect()}
        if not left:
            break
        first_round = known is None
        if first_round:
            # All sets of later nodes are among these.
            known = stored(_of_sets(prints, shared.where("kind != 'small'").select("set").distinct(), "tokens", "members"), "known")
        if "whole" in left:
            within = stored(shared.where("kind = 'whole'").select("node", "set", "joined").join(known.select("set", "members"), "set")
                            .groupBy("node").applyInArrow(_links_within(similarity), "src long, dst long").distinct(), "within")
            linked = within if linked is None else linked.union(within)
        if "large" not in left:
            break
        large = shared.where("kind = 'large'")
        # The centre has, bit by bit, what most of the node's documents have.
        counts = [F.sum(F.shiftrightunsigned(f"bits{k // 64}", k % 64).bitwiseAND(F.lit(1))).alias(f"n{k}") for k in range(TOKENS)]
        half = [F.when(F.col(f"n{k}") * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), k % 64)).otherwise(F.lit(0).cast("long")) for k in range(TOKENS)]
        majority = [half[start] for start in (0, 64)]
        for k in range(1, 64):
            majority = [x.bitwiseOR(half[start + k]) for x, start in zip(majority, (0, 64), strict=True)]
        centres = large.groupBy("node").agg(F.count(F.lit(1)).alias("n"), *counts).select(
            "node", majority[0].alias("c0"), majority[1].alias("c1"))
        members = large.join(centres, "node")
        far = F.bit_count(F.col("bits0").bitwiseXOR(F.col("c0"))) + F.bit_count(F.col("bits1").bitwiseXOR(F.col("c1")))
        lead = stored(members.groupBy("node").agg(
            F.min(F.struct(far, -F.col("copies"), F.hash("set"), "set", "joined")).alias("near"),
            F.max(F.struct("copies", -far, F.hash("set"), "set"))["set"].alias("common")).select(
            "node", F.col("near.set").alias("near"), F.col("near.joined").alias("held"), "common"), "centres")
        # In the first round nodes of all trees that have the same centre are one; later nodes go on by themselves.
        path = F.col("near") if first_round else F.col("node")
        led = stored(large.join(lead, "node").withColumn("joined", F.col("joined") & F.col("held")).select(path.alias("path"), "near", "common", *_SKETCH).distinct(), "led")
        leads = led.select(F.col("set").alias("src"), F.explode(F.array("near", "common")).alias("dst")).where("src != dst").distinct()
        like = stored(_similar(leads, known, similarity), "like")
        linked = like if linked is None else linked.union(like)
        if first_round:
            most = branches_for(similarity)
            led = stored(_merged_centres(led, stored(link_groups(like), "groups")), "merged")
        else:
            most = tuple(min(2, d) for d in range(TOKENS + 1))
            to_near = like.select(F.col("src").alias("set"), F.col("dst").alias("near"), F.lit(True).alias("like"))
            led = led.join(to_near, ["set", "near"], "left").withColumn("joined", F.col("joined") | (F.col("set") == F.col("near")) | F.coalesce("like", F.lit(False)))
        centre = known.select(F.col("set").alias("near"), F.col("tokens").alias("centre"))
        apart = led.select("path", "near", *_SKETCH).distinct().join(known.select("set", "tokens"), "set").join(centre, "near").select("path", "tokens", "centre", *_SKETCH)
        others = stored(apart.where("not joined").mapInArrow(_branch_on(most), _NODES), "others")
        # Joined sets only go where they meet others.
        nodes = others.union(apart.where("joined").mapInArrow(_branch_on(most, hash_filter(others, "node")), _NODES)).distinct()
    found = found.distinct()
    members = stored(_of_sets(prints, found.select(F.explode(F.array("src", "dst")).alias("set")).distinct(), "members"), "members")
    confirmed = _similar(found, members, similarity)
    return confirmed if linked is None else confirmed.union(linked)


def link_groups(links: DataFrame) -> DataFrame:
    """Group every end of ``links`` (src, dst) belongs to: id and component, any one member's id.

    Dense groups have many more links than members. Every set first joins its
    smallest neighbour, and only links between what remains take part in the
    rounds that follow.
    """
    spark = links.sparkSession
    ends = links.select("src", "dst").union(links.select("dst", "src")).toDF("id", "other")
    path = scratch_path(spark, "hooks")
    ends.groupBy("id").agg(F.least("id", F.min("other")).alias("low")).write.parquet(path)
    hooks = spark.read.schema("id long, low long").parquet(path)
    a, b = (hooks.toDF(end, low) for end, low in (("src", "a"), ("dst", "b")))
    left = links.join(a, "src").join(b, "dst").where("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()
    groups = connected_components(hooks.select(F.col("low").alias("id")), left).withColumnRenamed("id", "low")
    return hooks.join(groups, "low").select("id", "component")


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
                          doc: str = "doc_id", text: str = "text", miss: float = 1e-6) -> DataFrame:
    """Every document with its set size and its group of near duplicates.

    Returns doc, n_shingles, component_id (the smallest document id that links
    lead to, its own included) and kept (whether it is that document), one row
    per input row. Texts with fewer words than a shingle count as one shingle.
    Documents without text or words are alone in their group. Repeated rows
    and equal texts are linked; rows whose id is null join groups, but never
    name them, and are kept only if no row of the group has an id. Other
    columns are ignored. ``miss`` bounds the chance of not comparing a pair at
    the threshold.
    """
    spark = docs.sparkSession
    rows_at, sets_at, links_at = (scratch_path(spark, label) for label in ("rows", "sets", "links"))
    # Fingerprints are larger than the texts' sets; only what the result reads outlasts the search.
    with passing_paths(spark) as new_path:
        path = new_path("fingerprints")
        schema = "doc long, n_shingles long, set long, members binary, tokens binary, bits0 long, bits1 long, nodes array<long>"
        (docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
         .mapInArrow(_fingerprints(trees_for(similarity, miss), shingle_words, similarity), schema).write.parquet(path))
        prints = spark.read.schema(schema).parquet(path)
        prints.select("doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set")).alias("set")).write.parquet(rows_at)
        rows = spark.read.schema("doc long, n_shingles long, set long").parquet(rows_at)
        rows.where("set is not null").groupBy("set").agg(F.count(F.lit(1)).alias("copies"), F.min("doc").alias("first")).write.parquet(sets_at)
        first = spark.read.schema("set long, copies long, first long").parquet(sets_at)
        similar_sets(prints, first, similarity, new_path).write.parquet(links_at)
    links = spark.read.schema("src long, dst long").parquet(links_at)
    groups = link_groups(links)
    named = first.join(groups, first["set"] == groups["id"], "left").select("set", "first", F.coalesce("component", "set").alias("component"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    member = named.join(names, "component").select("set", "component_id")
    joined = rows.where("set is not null").join(member, "set").select("doc", "n_shingles", "component_id").union(
        rows.where("set is null").select("doc", "n_shingles", F.col("doc").alias("component_id")))
    return joined.select(F.col("doc").alias(doc), "n_shingles", "component_id", F.col("doc").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of every group the one with the smallest id stays, with all its columns.

    Rows that share an id count as one document only if their texts are equal.
    Of a group in which no row has an id, one row stays.
    """
    keyed = docs.withColumn("__row", F.xxhash64(doc, text))
    groups = (near_duplicate_groups(keyed, similarity, shingle_words, "__row", text)
              .groupBy("__row", "component_id").agg(F.count(F.lit(1)).alias("__rows"), F.max("n_shingles").alias("size")))
    ids = keyed.select("__row", F.col(doc).alias("id")).distinct()
    # Rows without words are alone in their group, so those without an id are different documents.
    apart = (F.col("__rows") == 1) | (F.col("id").isNull() & (F.col("size") == 0))
    first = groups.join(ids, "__row").groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "__row", apart.alias("__apart"))).alias("first"))
    rows = keyed.join(first.select("first.__row", "first.__apart"), "__row")
    return rows.where("__apart").union(rows.where("not __apart").dropDuplicates(["__row"])).select(*docs.columns)
