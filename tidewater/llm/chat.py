"""Repairing and rendering conversations whose turns don't alternate as a chat model expects.

Legal conversations have an optional system turn, then user and assistant
turns in alternation, user first. Dynamic programming over this automaton finds
the cheapest repair of all turns: merging a turn into the one before it,
giving it another role, or inserting an empty turn. No text is dropped.

The programme is a chain of small (min, +) matrices, one per turn, so a
conversation that is too long for one task is cut after every so many turns:
each piece's matrix says what it costs between any two states, and the states at the cuts
follow from these.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import scratch_path

ROLES = ("system", "user", "assistant")
#: States: nothing yet, or the role of the last turn.
START = 3
#: Costs of a repair; giving a turn a role where it has none that is known costs least, a wrong one most.
MERGE, RELABEL, UNKNOWN, INSERT = 1, 3, 1, 2
_FAR = 10**12
#: Turns in a piece of a very long conversation; shorter ones are never cut.
PIECE = 10_000

#: From state and role: the cost of a turn and the empty turns before it; a merge stays in its state.
_STEPS: dict[tuple[int, int], tuple[int, tuple[int, ...]]] = {
    (START, 0): (0, ()), (START, 1): (0, ()), (START, 2): (INSERT, (1,)),
    (0, 0): (MERGE, ()), (0, 1): (0, ()), (0, 2): (INSERT, (1,)),
    (1, 1): (MERGE, ()), (1, 2): (0, ()), (2, 1): (0, ()), (2, 2): (MERGE, ()),
}


def _relabel(role: str | None, to: int) -> int:
    if role not in ROLES:
        return UNKNOWN
    return 0 if ROLES[to] == role else RELABEL


def best_roles(roles: Iterable[str | None], entry: int = START, leave: int | None = None) -> tuple[int, list[int]]:
    """The cheapest cost and the new role of every turn, from state ``entry`` and to state ``leave`` if that is given."""
    cost = [_FAR] * 4
    cost[entry] = 0
    back = []
    for role in roles:
        now, came = [_FAR] * 4, [0] * 4
        for (state, to), (price, _) in _STEPS.items():
            total = cost[state] + price + _relabel(role, to)
            if total < now[to]:
                now[to], came[to] = total, state
        cost = now
        back.append(came)
    # A conversation doesn't end with its system turn: that would need an empty user turn.
    end = leave if leave is not None else min((1, 2, 0, START), key=lambda s: cost[s] + INSERT * (s == 0))
    state, path = end, []
    for came in reversed(back):
        path.append(state)
        state = came[state]
    return cost[end] + (INSERT if leave is None and end == 0 else 0), path[::-1]


def render(turns: list[tuple[str, int]], state: int, last: bool) -> str:
    """Turns (text, role) in chat markup, going on from ``state``; a merged turn continues the one before on a new line."""
    out = []
    for text, role in turns:
        if role == state:
            out.append("\n" + text)
            continue
        for step in (*_STEPS[state, role][1], role):
            out.append(("" if state == START else "<|end|>\n") + f"<|{ROLES[step]}|>\n")
            state = step
        out.append(text)
    if last and state == 0:
        out.append("<|end|>\n<|user|>\n")
    return "".join(out) + ("<|end|>\n" if last else "")


def _piece_costs(piece: pa.Table) -> pa.Table:
    """Grouped task: what a piece costs between any two states."""
    cost = np.full((4, 4), _FAR)
    np.fill_diagonal(cost, 0)
    for role in piece["role"].to_pylist():
        now = np.full((4, 4), _FAR)
        for (state, to), (price, _) in _STEPS.items():
            now[:, to] = np.minimum(now[:, to], cost[:, state] + price + _relabel(role, to))
        cost = now
    return pa.table({"conv": piece["conv"][:1], "piece": piece["piece"][:1], "costs": pa.array([cost.ravel().tolist()])})


def _cuts(pieces: pa.Table) -> pa.Table:
    """Grouped task: the states in which a conversation's pieces begin and end."""
    pieces = pieces.sort_by("piece")
    costs = np.array(pieces["costs"].to_pylist()).reshape(-1, 4, 4)
    total, back = np.full(4, _FAR), []
    total[START] = 0
    for cost in costs:
        both = total[:, None] + cost
        back.append(both.argmin(0))
        total = both.min(0)
    total[0] += INSERT
    state = min((1, 2, 0, START), key=lambda s: total[s])
    states = [state]
    for came in reversed(back):
        state = int(came[state])
        states.append(state)
    states.reverse()
    n = len(costs)
    return pa.table({"conv": pieces["conv"], "piece": pieces["piece"], "entry": pa.array(states[:-1]), "leave": pa.array(states[1:]), "last": pa.array([k == n - 1 for k in range(n)])})


def _repair(piece: pa.Table) -> pa.Table:
    """Grouped task: one piece, repaired and rendered."""
    piece = piece.sort_by([("turn", "ascending"), ("tie", "ascending")])
    entry, leave, last = (piece[c][0].as_py() for c in ("entry", "leave", "last"))
    roles = piece["role"].to_pylist()
    entry, last = START if entry is None else entry, last is None or last
    cost, path = best_roles(roles, entry, leave)
    text = render([(t or "", r) for t, r in zip(piece["text"].to_pylist(), path, strict=True)], entry, last)
    changed = sum(ROLES[r] != role for r, role in zip(path, roles, strict=True))
    cost += INSERT if last and leave == 0 else 0
    return pa.table({"conv": piece["conv"][:1], "piece": piece["piece"][:1], "n_turns": pa.array([len(path)]), "relabelled": pa.array([changed]), "cost": pa.array([cost]), "rendered": pa.array([text])})


def format_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Every conversation repaired at least cost and rendered: conv_id, piece, n_turns, relabelled, cost, rendered.

    A conversation is one piece, 0, up to ``PIECE`` turns. Longer ones have a
    piece for every so many turns; their texts joined by ascending ``piece``
    are the rendering.
    Turns are ordered by turn (null first), then by their content's hash;
    repeated rows are turns of their own and get merged. Null texts are empty;
    null and unknown roles take whichever role is cheapest. Turns without a
    conversation id form one conversation.
    """
    spark = turns.sparkSession
    rows = turns.select(F.col(conversation).cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"), "role", "text", F.xxhash64("role", "text").alias("tie"))
    path = scratch_path(spark, "turns")
    order = ["conv", "turn", "tie"]
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({"part": F.spark_partition_id(), "place": place}).write.parquet(path)
    turns = spark.read.schema("conv long, turn long, role string, text string, tie long, part int, place long").parquet(path)
    # A turn's number in its conversation follows from how many turns the partitions before it hold.
    parts = turns.groupBy("conv", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held"))
    whole, before = Window.partitionBy("conv"), Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spread = parts.withColumns({"turns": F.sum("held").over(whole), "earlier": F.coalesce(F.sum("held").over(before), F.lit(0))}).where(F.col("turns") > PIECE)
    spread = spread.select(F.col("conv").alias("of"), F.col("part").alias("at"), (F.col("earlier") - F.col("first")).alias("shift"))

    def stored() -> DataFrame:
        piece = F.coalesce(F.floor((F.col("place") + F.col("shift")) / PIECE), F.lit(0)).cast("int")
        return turns.join(spread, F.expr("conv <=> of and part = at"), "left").select("conv", "turn", "role", "text", "tie", piece.alias("piece"))

    cut = stored().where("piece > 0").select("conv").distinct()
    long = stored().select("conv", "turn", "tie", "role", "piece").join(cut.withColumnRenamed("conv", "of"), F.expr("conv <=> of")).drop("of")
    costs = long.groupBy("conv", "piece").applyInArrow(lambda t: _piece_costs(t.sort_by([("turn", "ascending"), ("tie", "ascending")])), "conv long, piece int, costs array<long>")
    cuts = costs.groupBy("conv").applyInArrow(_cuts, "conv long, piece int, entry long, leave long, last boolean")
    cuts = cuts.withColumnsRenamed({"conv": "of", "piece": "at"})
    placed = stored().join(cuts, F.expr("conv <=> of and piece = at"), "left").drop("of", "at")
    done = placed.groupBy("conv", "piece").applyInArrow(_repair, "conv long, piece int, n_turns long, relabelled long, cost long, rendered string")
    return done.withColumnRenamed("conv", conversation)
