"""Grouping, deduplication, ranking and join operators on small rows built here.

The rows built in this module are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators import (
    ascending, count_matches, dedupe, descending, explode_pairs, rank_within, top_groups, word_count,
)


def test_dedupe_keeps_first_by_order_and_never_mixes_rows(spark):
    df = spark.createDataFrame(
        [("k", None, 7, "x"), ("k", None, 2, "y"), ("k", None, None, "z"), ("j", "a", 1, None), ("j", "a", 1, "b")],
        "k string, n string, q int, c string")
    got = sorted(tuple(r) for r in dedupe(df, ["k", "n"], ascending("q", "c")).collect())
    assert got == [("j", "a", 1, "b"), ("k", None, 2, "y")]


def test_dedupe_is_idempotent(spark, odd_tables):
    from tidewater.functions import clean_description
    from tidewater.plans.mentions import dedupe_mentions, parse_mentions
    from tidewater.plans.retail import DEDUPE_KEYS, SURVIVOR_ORDER

    raw = spark.read.parquet(f"{odd_tables}/retail_lines.parquet")
    normalised = raw.withColumn("description", clean_description("description"))
    once = dedupe(normalised, DEDUPE_KEYS, ascending(*SURVIVOR_ORDER))
    twice = dedupe(once, DEDUPE_KEYS, ascending(*SURVIVOR_ORDER))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    unique = dedupe_mentions(parse_mentions(spark.read.parquet(f"{odd_tables}/mention_messages.parquet")))
    assert unique.count() == dedupe_mentions(unique).count()


def test_top_groups_tie_goes_to_smaller_key_nulls_last(spark):
    df = spark.createDataFrame([("b", 10), ("a", 4), ("a", 6), (None, 10), ("c", None)], "g string, v int")
    assert [tuple(r) for r in top_groups(df, ["g"], F.sum("v"), "s", k=2).collect()] == [("a", 10), ("b", 10)]
    lowest = top_groups(df, ["g"], F.sum("v"), "s", largest=False).collect()
    assert [tuple(r) for r in lowest] == [("a", 10)]


def test_rank_within_limits_each_group(spark):
    df = spark.createDataFrame([("x", i) for i in range(5)] + [("y", 1)], "g string, v int")
    got = sorted(tuple(r) for r in rank_within(df, ["g"], descending("v"), 2).collect())
    assert got == [("x", 3, 2), ("x", 4, 1), ("y", 1, 1)]


def test_count_matches_keeps_zero_and_ignores_null_keys(spark):
    tracks = spark.createDataFrame([("T1",), ("T2",), ("T1",)], "id string")
    mentions = spark.createDataFrame([("T1",), ("T1",), ("T9",), (None,)], "id_song string")
    got = sorted(tuple(r) for r in count_matches(tracks, mentions, "id", "id_song").collect())
    assert got == [("T1", 2), ("T1", 2), ("T2", 0)]


def test_word_count_per_batch_fixture(spark):
    df = spark.createDataFrame([("a b a",), (None,), ("",)], "t string")
    assert sorted(tuple(r) for r in word_count(df, "t").collect()) == [("a", 2), ("b", 1)]


def test_explode_pairs(spark):
    df = spark.createDataFrame([(1, ["b", "a", "b", "c", None]), (2, ["x"]), (3, []), (4, None)], "k int, xs array<string>")
    got = sorted(tuple(r) for r in explode_pairs(df, "xs", keep=["k"]).collect())
    assert got == [(1, "a", "b"), (1, "a", "c"), (1, "b", "c")]
