"""Profiles, subtotals, retweet cascades, mortality factors and erasure, on usual and odd tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from expected_sql import assert_same_rows, rows_of_frame
from tidewater.plans import cascades, erasure, mortality, profile, sales_cube, tweets
from tidewater.sources import catalog

REPORTS = {
    "source profile": (profile.source_profile, profile.SOURCE_PROFILE_SQL),
    "sales cube": (sales_cube.retail_sales_cube, sales_cube.RETAIL_SALES_CUBE_SQL),
    "retweet cascades": (cascades.tweet_retweet_cascades, cascades.TWEET_RETWEET_CASCADES_SQL),
    "mortality factors": (mortality.covid_mortality_factors, mortality.COVID_MORTALITY_FACTORS_SQL),
    "tweet erasure": (erasure.tweet_erasure_job, erasure.TWEET_ERASURE_JOB_SQL),
}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_report_matches_sql(spark, request, name, folder):
    report, sql = REPORTS[name]
    tables = request.getfixturevalue(folder)
    assert_same_rows(report(spark, tables), tables, sql)


def test_cascades_match_walks_with_circles_and_long_chains(spark):
    # Made-up tweets: a chain of 40, a circle of three with a tail, a tweet that retweets itself, and random retweets.
    rng = random.Random(8)
    parents = {k: k - 1 for k in range(1, 40)} | {100: 101, 101: 102, 102: 100, 103: 100, 104: 103, 105: 105}
    parents |= {k: rng.choice([5, 5, 5, 20, 100, 999, rng.randrange(200, k)]) for k in range(201, 300)}
    schema = "id long, created_at timestamp, user struct<screen_name string>, retweeted_status struct<id long>"
    rows = [(k, None, (f"u{k % 7}",), (parents[k],) if k in parents else None) for k in [0, 200, *parents]]
    wanted: dict[int, list] = {}
    for k in parents:
        at, steps = k, 0
        while at in parents and steps <= len(parents):
            at, steps = parents[at], steps + 1
        if at not in parents:
            wanted.setdefault(at, []).append((steps, k % 7))
    found = cascades.retweet_cascades(spark.createDataFrame(rows + rows[:50], schema)).drop("last_at")
    assert rows_of_frame(found) == sorted(((root, len(w), max(s for s, _ in w), len({u for _, u in w})) for root, w in wanted.items()), key=repr)


def test_empty_tables(spark, tables):
    lines = spark.read.parquet(f"{tables}/retail_lines.parquet").limit(0)
    assert sales_cube.sales_cube(sales_cube.clean_sales(lines)).count() == 0
    rows = profile.profile_columns(lines, "retail_lines").collect()
    assert len(rows) == len(lines.columns) and {(r.rows, r.nulls, r.distinct_values, r.top_rows, r.max_length) for r in rows} == {(0, 0, 0, 0, None)}
    assert cascades.retweet_cascades(spark.read.parquet(f"{tables}/tweet_objects.parquet").limit(0)).count() == 0


def test_profile_takes_signed_zeros_and_nans_as_equal(spark):
    numbers = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,)], "x double")
    row = profile.profile_columns(numbers, "numbers").first()
    assert (row.rows, row.nulls, row.distinct_values, row.top_rows) == (5, 1, 2, 2)


def test_erased_users_leave_no_stored_row(spark, tables):
    rows = spark.read.parquet(f"{tables}/tweet_rows.parquet")
    erased = catalog.run_database(spark, "erased")
    tweets.batch_job(spark, rows, erased)
    names = tweets.clean_tweets(rows).select("username").where(F.col("username").endswith("3")).distinct()
    kept = tweets.clean_tweets(rows).where("username is null or not endswith(username, '3')")
    for _ in range(2):  # erasing again changes nothing
        erasure.erase_users(spark, names, erased)
        assert rows_of_frame(spark.table(f"{erased}.{tweets.HISTORY_TABLE}")) == rows_of_frame(kept)
        assert rows_of_frame(spark.table(f"{erased}.{tweets.SNAPSHOT_TABLE}")) == rows_of_frame(tweets.tweet_snapshot(kept))
    for path in spark.table(f"{erased}.{tweets.HISTORY_TABLE}").inputFiles():
        assert spark.read.parquet(path).join(names, "username").count() == 0
