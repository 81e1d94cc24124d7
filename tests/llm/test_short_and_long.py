"""Very short benchmark items, very long conversations, and stages that must not depend on settings."""

from __future__ import annotations

import random

from tidewater.llm import chat, decontamination


def test_short_items_must_stand_there_whole(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["the", "of", "and", "in", "a"]) + " " + "".join(rng.choices("bcdfg", k=5)) for _ in range(n))
    seven = "one two three four five six seven"
    texts = [prose(60), f"{prose(9)} The of. {prose(9)}", f"{prose(9)} {seven} {prose(9)}", f"{prose(9)} {seven[:-6]} {prose(9)}", "the", "of the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(0, "the of"), (1, "the"), (2, seven), (3, f"{seven} eight nine ten eleven twelve")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 0), (2, 2)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {0, 3, 4, 5}
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_conversations_are_cut_at_fixed_turns_only(spark, monkeypatch):
    # Made-up turns: many short conversations, ties, repeated rows and one long conversation.
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), f"t{rng.randrange(9)}", "x") for c in [*range(60), None] for t in range(rng.randrange(1, 9))]
    rows += rows[:20] + [(99, t, rng.choice(["user", "assistant"]), f"long {t}", "x") for t in range(1000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string")

    def repaired():
        return sorted(map(tuple, chat.format_conversations(turns).collect()), key=str)

    whole = repaired()
    assert len(whole) == 62 and all(row[1] == 0 for row in whole)
    monkeypatch.setattr(chat, "PIECE", 300)
    pieces = {}
    settings = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for partitions in (1, 20, 200):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            pieces[partitions] = repaired()
    finally:
        for key, value in settings.items():
            spark.conf.set(key, value)
    assert pieces[1] == pieces[20] == pieces[200]
    long = sorted(row for row in pieces[1] if row[0] == 99)
    assert [row[1] for row in long] == [0, 1, 2, 3] and [row[2] for row in long] == [300, 300, 300, 100]
    joined = "".join(row[5] for row in long)
    assert joined == next(row[5] for row in whole if row[0] == 99)
    assert [row for row in pieces[1] if row[0] != 99] == [row for row in whole if row[0] != 99]
    assert chat.format_conversations(turns.limit(0)).count() == 0
