"""Corpus stages judge every row by itself, also rows without an id or with a shared one."""

from __future__ import annotations

import random

import pytest

from tidewater.llm import decontamination, near_duplicates


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(5)]


def test_a_leak_takes_no_clean_rows_along(spark, texts):
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (None, None), (5, texts[0]), (5, texts[2])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    left = decontamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(None, texts[1]), (None, None), (5, texts[2])], key=str)


def test_copies_without_ids_are_dropped(spark, texts):
    near = texts[0] + " more"
    rows = [(None, texts[0]), (None, texts[0]), (None, near), (None, texts[1]), (7, texts[1] + " more"), (9, texts[1]), (7, texts[2]), (7, texts[2]), (None, ""), (None, ""), (None, texts[3])]
    left = [tuple(r) for r in near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sum(r in left for r in [(None, texts[0]), (None, near)]) == 1
    rest = [r for r in left if r[1] not in (texts[0], near)]
    assert len(left) == len(rest) + 1
    assert sorted(rest, key=str) == sorted([(7, texts[1] + " more"), (7, texts[2]), (None, ""), (None, ""), (None, texts[3])], key=str)
