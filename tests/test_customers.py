"""Returns traced to purchases, cohorts, and recommendations, with very busy customers and users."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from expected_sql import assert_same_rows, rows_of_frame
from tidewater.operators.asof import latest_large_enough
from tidewater.operators.numbering import number_rows
from tidewater.plans import customers, recommend
from tidewater.plans.mentions import parse_mentions


def test_busy_customer_matches_brute_force(spark):
    # Made-up lines: one customer has most of them, with ties in time and repeated returns.
    rng = random.Random(4)
    start = dt.datetime(2022, 1, 1)
    key = lambda: rng.choice([1] * 9 + [2, None])
    time = lambda: rng.choice([start + dt.timedelta(hours=rng.randrange(300))] * 9 + [None])
    asks = [(key(), time(), rng.choice([1, 2, 3, 7, 8, 100, 2**31 - 1])) for _ in range(400)]
    offers = [(key(), time(), rng.choice([1, 2, 4, 7, 9, 64, 2**31 - 1]), f"i{rng.randrange(50):02d}") for _ in range(600)]

    def best(key, at, least):
        fits = [(t, pick) for k, t, size, pick in offers if None not in (key, at, t) and k == key and t <= at and size >= least]
        latest = max((t for t, _ in fits), default=None)
        return latest, min((pick for t, pick in fits if t == latest), default=None)

    events = spark.createDataFrame(asks, "who long, at timestamp, least long")
    found = latest_large_enough(events, spark.createDataFrame(offers, "who long, at timestamp, units long, pick string"),
                                keys=["who"], time="at", least="least", size="units", pick="pick")
    wanted = spark.createDataFrame([(*a, *best(*a)) for a in asks], "who long, at timestamp, least long, match_time timestamp, match_pick string")
    assert rows_of_frame(found) == rows_of_frame(wanted)


def test_repeated_lines_change_no_cohort(spark, tables):
    lines = spark.read.parquet(f"{tables}/retail_lines.parquet")
    assert_same_rows(customers.cohort_retention(customers.clean_sales(lines.union(lines))), tables, customers.RETAIL_COHORT_RETENTION_SQL)


def test_rows_are_numbered_in_order(spark):
    numbered = number_rows(spark.range(1000).repartition(7), [F.desc("id")], "place")
    assert numbered.where("place != 999 - id").count() == 0 and numbered.count() == 1000


def test_recommendations_find_held_out_tracks(spark, tables):
    tracks = spark.read.parquet(f"{tables}/track_catalog.parquet")
    pairs = recommend.listened(parse_mentions(spark.read.parquet(f"{tables}/mention_messages.parquet")), tracks).cache()
    train, held_out = recommend.split_latest(pairs)
    songs = recommend.recommend(train, held_out, tracks).cache()
    assert songs.join(train, ["username", "id"]).count() == 0
    assert songs.select("username", "id").distinct().count() == songs.count() == 10 * held_out.count()
    # What everyone's ten most popular unknown tracks would find.
    known = {}
    for row in train.collect():
        known.setdefault(row.username, set()).add(row.id)
    fame = [r.id for r in train.groupBy("id").count().orderBy(F.desc("count"), "id").collect()]
    popular = sum(row.id in [i for i in fame if i not in known[row.username]][:10] for row in held_out.collect())
    assert songs.join(held_out, ["username", "id"]).count() >= 0.8 * popular > 0


def test_user_who_knows_nearly_everything(spark):
    # Made-up users: one knows all tracks but three, the others a few.
    tracks = spark.createDataFrame([(f"t{i:03d}",) for i in range(200)], "id string")
    train = [("fan", f"t{i:03d}") for i in range(197)] + [(f"u{k}", f"t{(k * j) % 200:03d}") for k in range(1, 9) for j in range(1, 6)]
    train = spark.createDataFrame(sorted(set(train)), "username string, id string")
    songs = recommend.recommend(train, spark.createDataFrame([("fan",), ("u3",)], "username string"), tracks)
    found = {}
    for row in songs.orderBy("position").collect():
        found.setdefault(row.username, []).append(row.id)
    assert sorted(found["fan"]) == ["t197", "t198", "t199"] and len(found["u3"]) == 10
    assert recommend.recommend(train.limit(0), train.limit(0), tracks).count() == 0
