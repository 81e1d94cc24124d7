"""Stream jobs over several micro-batches: equal to batch answers, restartable, idempotent."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from expected_sql import assert_same_rows
from tidewater.plans import live, mentions, streams, tracks, tweets
from tidewater.schemas import MESSAGE_SCHEMA
from tidewater.session import shared_dir
from tidewater.sources.topics import replay_topic
from tidewater.streaming import charts, landing, sessions, state, tail, words
from tidewater.streaming.batches import read_batches, run_to_end, write_batch


def fresh(spark, label):
    return f"{shared_dir(spark)}/test-{label}-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def message_files(spark, tables):
    """The stored messages as six files written one after another in arrival order.

    A file stream takes files in the order they appeared, so each file is a
    micro-batch of later arrivals than the one before, as on a message bus.
    """
    path = fresh(spark, "messages")
    messages = spark.read.parquet(f"{tables}/mention_messages.parquet").withColumn("_us", F.unix_micros("timestamp"))
    cuts = messages.approxQuantile("_us", [i / 6 for i in range(1, 6)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(6):
        part = messages
        if bounds[i] is not None:
            part = part.where(F.col("_us") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_us") <= bounds[i + 1])
        part.drop("_us").coalesce(1).write.parquet(f"{path}/arrival{i}")
    return f"{path}/arrival*"


def replay(spark, path):
    return replay_topic(spark, path, max_files_per_trigger=1)


def test_running_counts_over_batches(spark, tables, message_files):
    run = fresh(spark, "counts")
    query = run_to_end(state.start_track_counts(replay(spark, message_files), f"{run}/c", f"{run}/k"))
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 6
    assert_same_rows(state.read_track_counts(spark, f"{run}/c"), tables, streams.STREAM_TRACK_MENTION_COUNTS_SQL)


def test_dedupe_over_batches_never_repeats(spark, tables, message_files):
    run = fresh(spark, "dedupe")
    run_to_end(state.start_unique_mentions(replay(spark, message_files), f"{run}/m", f"{run}/k"))
    assert_same_rows(state.read_unique_mentions(spark, f"{run}/m"), tables, mentions.MENTIONS_DEDUPE_SQL)


def test_sessions_merge_across_batches(spark, tables, message_files):
    run = fresh(spark, "sessions")
    run_to_end(state.start_user_sessions(replay(spark, message_files), f"{run}/s", f"{run}/k"))
    assert_same_rows(state.read_user_sessions(spark, f"{run}/s"), tables, streams.STREAM_USER_SESSIONS_SQL)


def test_hourly_and_late_arrivals_over_batches(spark, tables, message_files):
    run = fresh(spark, "hourly")
    run_to_end(state.start_hourly_mentions(replay(spark, message_files), f"{run}/h", f"{run}/k"))
    assert_same_rows(state.read_hourly_mentions(spark, f"{run}/h"), tables, streams.STREAM_HOURLY_MENTIONS_SQL)
    run_to_end(state.start_late_arrivals(replay(spark, message_files), f"{run}/l", f"{run}/k2"))
    assert_same_rows(state.read_late_arrivals(spark, f"{run}/l"), tables, streams.STREAM_LATE_ARRIVALS_SQL)


def one_by_one(spark, label, messages):
    """A stream with one micro-batch per message (arrival, value)."""
    source = fresh(spark, label)
    for i, (arrival, value) in enumerate(messages):
        spark.createDataFrame([(None, value.encode(), "t", 0, i, arrival, 0)],
                              "key binary, value binary, topic string, partition int, offset bigint, "
                              "timestamp timestamp, timestampType int").coalesce(1).write.parquet(f"{source}/arrival{i}")
    return replay(spark, f"{source}/arrival*")


def test_late_and_future_messages_count(spark):
    # Made-up messages. Those of u belong to one evening; the last three of them come ten days late,
    # after a message that is dated ten years ahead.
    day = dt.datetime(2021, 1, 1)
    events = [("u", "2021-01-01 12:00:00", 0), ("u", "2021-01-01 12:10:00", 0), ("v", "2031-01-01 00:00:00", 1),
              ("v", "2021-01-02 10:00:00", 1), ("w", "2021-01-11 09:00:00", 10), ("u", "2021-01-01 12:05:00", 10),
              ("u", "2021-01-01 11:50:00", 10), ("u", "2021-01-01 13:30:00", 10)]
    messages = [(day + dt.timedelta(days=late, hours=14, seconds=i), f"{date}|b'{user}'|https://open.spotify.com/track/{'a' * 22}")
                for i, (user, date, late) in enumerate(events)]
    run = fresh(spark, "late")
    run_to_end(state.start_user_sessions(one_by_one(spark, "late-src", messages), f"{run}/s", f"{run}/k"))
    half = dt.timedelta(minutes=30)
    found = state.read_user_sessions(spark, f"{run}/s")
    got = sorted(tuple(r) for r in found.where("username = 'u'").collect())
    assert got == [("u", day.replace(hour=11, minute=50), day.replace(hour=12, minute=10) + half, 4),
                   ("u", day.replace(hour=13, minute=30), day.replace(hour=14), 1)]
    assert found.count() == 5
    assert sessions.closed_sessions(found, dt.datetime(2021, 1, 11, 9)).count() == 3

    run_to_end(state.start_hourly_mentions(one_by_one(spark, "late-hours", messages), f"{run}/h", f"{run}/k2"))
    hours = {r.window_start: (r.mentions, r.tracks) for r in state.read_hourly_mentions(spark, f"{run}/h").collect()}
    assert hours == {day.replace(hour=11): (1, 1), day.replace(hour=12): (3, 1), day.replace(hour=13): (1, 1),
                     dt.datetime(2031, 1, 1): (1, 1), dt.datetime(2021, 1, 2, 10): (1, 1), dt.datetime(2021, 1, 11, 9): (1, 1)}


def test_tweet_snapshot_over_batches(spark, tables):
    rows = spark.read.parquet(f"{tables}/tweet_rows.parquet")
    run = fresh(spark, "tweets")
    rows.repartition(3).write.parquet(f"{run}/rows")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{run}/rows")
    run_to_end(state.start_tweet_snapshot(stream, f"{run}/s", f"{run}/k"))
    keys = tweets.SNAPSHOT_KEYS
    found = state.read_tweet_snapshot(spark, f"{run}/s")
    wanted = tweets.clean_tweets(rows).select(*keys).distinct()
    assert found.count() == wanted.count()
    assert found.select(*keys).exceptAll(wanted).count() == 0
    assert found.exceptAll(tweets.clean_tweets(rows)).count() == 0


def test_landing_restart_loses_and_repeats_nothing(spark, tables, message_files):
    run = fresh(spark, "restart")
    sink, checkpoint = f"{run}/landed", f"{run}/checkpoint"
    first = landing.land_mentions(replay(spark, message_files), sink, checkpoint, processing_time="1 second")
    assert landing.stop_after_batches(first, 1) >= 1
    partial = landing.read_landed(spark, sink).count()
    run_to_end(landing.land_mentions(replay(spark, message_files), sink, checkpoint))
    landed = landing.read_landed(spark, sink)
    assert 0 < partial < landed.count()
    assert_same_rows(landed, tables, streams.MENTION_STREAM_LANDING_SQL)
    table = f"landing_{uuid.uuid4().hex[:8]}"
    landing.declare_landing_table(spark, table, sink)
    landing.declare_landing_table(spark, table, sink)
    assert spark.table(table).count() == landed.count()


def test_word_counts_reset_between_batches(spark):
    # Two made-up messages, ten seconds apart.
    base = dt.datetime(2021, 1, 1, 0, 0, 0)
    rows = [(b"a b a", base), (b"a", base + dt.timedelta(seconds=10))]
    src = fresh(spark, "words-src")
    for i, (value, ts) in enumerate(rows):
        spark.createDataFrame([(None, value, "t", 0, i, ts, 0)],
                              "key binary, value binary, topic string, partition int, offset bigint, "
                              "timestamp timestamp, timestampType int").write.parquet(f"{src}/part={i}")
    run = fresh(spark, "words")
    run_to_end(words.start_word_count(replay_topic(spark, f"{src}/*", 1), f"{run}/w", f"{run}/k",
                                      processing_time=None))
    got = sorted(tuple(r) for r in words.read_word_counts(spark, f"{run}/w").collect())
    assert got == [(base, "a", 2), (base, "b", 1), (base + dt.timedelta(seconds=10), "a", 1)]


def test_retried_batch_replaces_its_output(spark):
    path = fresh(spark, "retry")
    df = spark.createDataFrame([("a", 1)], "word string, count int")
    assert read_batches(spark, path, "word string, count int").count() == 0
    write_batch(df, path, 3)
    write_batch(df, path, 3)
    assert read_batches(spark, path, "word string, count int").count() == 1


def test_sessions_with_tied_times_and_exact_gap(spark):
    # Made-up events: a tie ten days after the first event, and a gap of exactly 30 minutes.
    t0 = dt.datetime(2020, 9, 10, 13, 25, 23)
    t1 = t0 + dt.timedelta(days=9, hours=16)
    rows = [("u", t0), ("u", t1), ("u", t1), ("u", t1 + dt.timedelta(minutes=30)), ("v", t0)]
    events = spark.createDataFrame(rows, "username string, event_time timestamp")
    got = sorted(tuple(r) for r in sessions.sessions_of(events).collect())
    half = dt.timedelta(minutes=30)
    assert got == [("u", t0, t0 + half, 1), ("u", t1, t1 + 2 * half, 3), ("v", t0, t0 + half, 1)]


def test_state_of_past_arrival_days_expires(spark):
    # Made-up messages of one user, a week between arrivals.
    day = dt.datetime(2021, 1, 1)
    link = f"https://open.spotify.com/track/{'a' * 22}"
    messages = [(day + dt.timedelta(days=7 * i), f"2021-01-01 12:{10 * i:02d}:00|b'u'|{link}") for i in range(4)]
    run = fresh(spark, "expiry")
    query = run_to_end(state.start_user_sessions(one_by_one(spark, "expiry-src", messages), f"{run}/s", f"{run}/k"))
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(kept) <= 2
    found = state.read_user_sessions(spark, f"{run}/s").collect()
    assert [tuple(r) for r in found] == [("u", day.replace(hour=12), day.replace(hour=13), 4)]


def test_hours_are_utc_in_half_hour_time_zones(spark, tables, message_files):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        run = fresh(spark, "kolkata")
        run_to_end(state.start_hourly_mentions(replay(spark, message_files), f"{run}/h", f"{run}/k"))
        starts = state.read_hourly_mentions(spark, f"{run}/h").select(F.unix_seconds("window_start") % 3600).distinct()
        assert [r[0] for r in starts.collect()] == [0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tail_tells_how_many_rows_it_left_out(spark, capsys):
    # Made-up messages in one micro-batch.
    source, run = fresh(spark, "tail-src"), fresh(spark, "tail")
    spark.range(25).selectExpr("cast(null as binary) key", "cast(concat('value', id) as binary) value", "'t' topic", "0 partition",
                               "id offset", "timestamp'2021-01-01' timestamp", "0 timestampType").coalesce(1).write.parquet(source)
    run_to_end(tail.tail(replay(spark, source), f"{run}/r", f"{run}/k"))
    assert "and 5 more rows" in capsys.readouterr().out
    assert read_batches(spark, f"{run}/r", tail.RECORD_SCHEMA).count() == 25


def test_words_count_by_the_time_of_receipt(spark):
    # Made-up messages: one stored before the subscription, one received late, one re-sent.
    base = dt.datetime(2021, 1, 1)
    schema = "value binary, timestamp timestamp, received timestamp"
    rows = [(b"old a", base, None), (b"a b", base, base + dt.timedelta(minutes=5)), (b"a b", base, base + dt.timedelta(minutes=5, seconds=9))]
    source, run = fresh(spark, "received-src"), fresh(spark, "received")
    spark.createDataFrame(rows, schema).write.parquet(source)
    records = spark.readStream.schema(schema).parquet(source)
    run_to_end(words.start_received_word_count(records, f"{run}/w", f"{run}/k", processing_time=None))
    got = sorted(tuple(r) for r in words.read_word_counts(spark, f"{run}/w").collect())
    assert got == [(base + dt.timedelta(minutes=5), "a", 2), (base + dt.timedelta(minutes=5), "b", 2)]
    stamped = words.stamp_received(replay(spark, source))
    assert stamped.isStreaming and dict(stamped.dtypes)["received"] == "timestamp"


def test_charts_grow_over_batches_and_restarts(spark, tables, message_files):
    run, database = fresh(spark, "charts"), f"charts_{uuid.uuid4().hex[:8]}"
    songs = tracks.clean_tracks(spark.read.parquet(f"{tables}/track_catalog.parquet"))
    first = charts.start_charts(replay(spark, message_files), songs, run, database, processing_time="1 second")
    landing.stop_after_batches(first, 1)
    run_to_end(charts.start_charts(replay(spark, message_files), songs, run, database))
    assert_same_rows(charts.read_charts(spark, database), tables, streams.LIVE_SONG_CHART_SQL)


def test_ranking_refreshes_from_landed_files(spark):
    # Made-up mentions: the second round repeats one of the first and adds two, one with a line feed inside.
    link = "https://open.tunes.example/track/"
    rounds = [[f"2021-01-01 00:00:00|b'u'|{link}a"], [f"2021-01-01 00:00:00|b'u'|{link}a", f"2021-01-01 00:00:01|b'u\nv'|{link}a", f"x|b'u'|{link}b"]]
    songs = spark.createDataFrame([("a", "One", "['X']"), ("b", "Two", "['Y']"), ("c", None, "[]")], "id string, name string, artists string")
    topic, run, database = fresh(spark, "topic"), fresh(spark, "ranking"), f"songs_{uuid.uuid4().hex[:8]}"
    for values in rounds:
        spark.createDataFrame([(None, v.encode(), "t", 0, i, dt.datetime(2021, 1, 1), 0) for i, v in enumerate(values)], MESSAGE_SCHEMA).write.mode("append").parquet(topic)
        ranking = live.refresh_ranking(spark, replay_topic(spark, topic), songs, run, database)
    assert [tuple(r) for r in ranking.collect()] == [("a", "X", "One", 2, 1), ("b", "Y", "Two", 1, 0), ("c", "", None, 0, 0)]
    assert landing.read_landed(spark, f"{run}/landed").count() == 4
