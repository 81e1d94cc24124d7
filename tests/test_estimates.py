"""Estimated reports stay inside their error bounds; checked against exact answers computed here."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from expected_sql import rows_of_sql
from tidewater.plans import mentions, retail, tracks, tweets


def within_rank(values_sorted, reported, target_rank, tolerance):
    lo = bisect.bisect_left(values_sorted, reported)
    hi = bisect.bisect_right(values_sorted, reported)
    if lo == hi:
        return False
    # ranks of the reported value span [lo, hi); accept when that span comes within tolerance of the target.
    return lo - tolerance <= target_rank <= hi - 1 + tolerance


def test_retail_quantity_quantiles(spark, tables):
    got = retail.retail_quantity_quantiles(spark, tables).collect()
    exact = defaultdict(list)
    for r in retail.retail_clean(spark, tables).select("country", "quantity").collect():
        exact[r.country].append(r.quantity)
    assert {r.country for r in got} == set(exact)
    for r in got:
        values = sorted(exact[r.country])
        n = len(values)
        assert r.lines == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert within_rank(values, value, q * (n - 1), 0.01 * n + 1), (r.country, q, value)


def test_mention_lag_quantiles(spark, tables):
    got = {r.day: r for r in mentions.mention_lag_quantiles(spark, tables).collect()}
    parsed = spark.read.parquet(f"{tables}/mention_messages.parquet")
    from tidewater.functions import decode_payload, parse_event_time, split_field

    lag = (F.unix_micros("timestamp") - F.unix_micros(parse_event_time(split_field(decode_payload("value"), 0)))) / 1e6
    exact = defaultdict(list)
    for r in parsed.select(F.to_date("timestamp").alias("day"), lag.alias("lag")).where("lag is not null").collect():
        exact[r.day].append(r.lag)
    assert set(got) == set(exact)
    for day, values in exact.items():
        values.sort()
        n = len(values)
        assert got[day].timed == n
        assert within_rank(values, got[day].p50, 0.5 * (n - 1), 0.005 * n + 1)
        assert within_rank(values, got[day].p99, 0.99 * (n - 1), 0.005 * n + 1)


def _check_distinct(got, exact):
    assert set(got) == set(exact)
    for key, true in exact.items():
        est = got[key]
        if true < 100:
            assert abs(est - true) <= 1, (key, est, true)
        else:
            assert abs(est - true) <= 0.05 * true, (key, est, true)


def test_approx_distinct_users_per_language(spark, tables):
    got = {r.language: r.users for r in tweets.approx_distinct_users_per_language(spark, tables).collect()}
    exact = {r[0]: r[1] for r in rows_of_sql(
        tables, f"SELECT language, count(DISTINCT username) FROM ({tweets.TWEETS_CLEAN_SQL}) GROUP BY 1")}
    _check_distinct(got, exact)


def test_approx_distinct_mentioners_per_track(spark, tables):
    got = {r.id: r.users for r in tracks.approx_distinct_mentioners_per_track(spark, tables).collect()}
    exact = {r[0]: r[1] for r in rows_of_sql(tables, f"""
        SELECT id_song, count(DISTINCT username) FROM ({mentions.MENTIONS_DEDUPE_SQL})
        WHERE id_song IN (SELECT id FROM track_catalog) GROUP BY 1""")}
    _check_distinct(got, exact)


def test_approx_top_tracks(spark, tables):
    got = {r.id_song: r.mentions for r in mentions.approx_top_tracks(spark, tables).collect()}
    counts = Counter({r[0]: r[1] for r in rows_of_sql(
        tables, f"SELECT id_song, count(*) FROM ({mentions.MENTIONS_PARSE_SQL}) WHERE id_song <> '' GROUP BY 1")})
    total = sum(counts.values())
    hundredth = sorted(counts.values(), reverse=True)[99]
    assert len(got) <= 100
    for track, est in got.items():
        assert abs(est - counts[track]) <= 0.001 * total
        assert counts[track] >= hundredth - 0.002 * total
    for track, true in counts.items():
        if true > hundredth + 0.002 * total:
            assert track in got
