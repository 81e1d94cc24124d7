"""The warehouse refresh and the scheduled tweet runs: lasting names, formats, and what a second run changes."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tidewater import __main__ as command_line
from tidewater.plans import attention, schedule, tweets, warehouse
from tidewater.session import shared_dir
from tidewater.sources import files


def test_second_refresh_replaces_reports_and_grows_the_history(spark, odd_tables):
    run = uuid.uuid4().hex[:8]
    folder = f"{shared_dir(spark)}/exports-{run}"
    for name in ("covid_daily", "retail_lines", "tweet_rows", "track_catalog"):
        files.write_csv(spark.read.parquet(f"{odd_tables}/{name}.parquet"), f"{folder}/{name}")
    names = [f"{label}_{run}" for label in ("covid", "retail", "tweets", "tracks")]
    before = len(spark.catalog.listDatabases())
    first = {r.table_name: r for r in warehouse.refresh(spark, folder, *names).collect()}
    again = {r.table_name: r for r in warehouse.refresh(spark, folder, *names).collect()}
    assert len(spark.catalog.listDatabases()) == before + 4
    history = f"{names[2]}.{tweets.HISTORY_TABLE}"
    assert again[history].rows == 2 * first[history].rows > 0
    assert {k: v for k, v in first.items() if k != history} == {k: v for k, v in again.items() if k != history}
    for table in warehouse.published_tables(*names):
        provider = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Provider'").first().data_type
        assert provider.lower() == ("orc" if table.split(".")[0] in names[:2] else "parquet")
    assert spark.table(f"{names[0]}.average_new_cases").columns == ["location", "avg_new_cases"]


def test_replayed_runs_leave_the_snapshot_unchanged(spark, odd_tables):
    objects = spark.read.parquet(f"{odd_tables}/tweet_objects.parquet")
    run = uuid.uuid4().hex[:8]
    folder, database = f"{shared_dir(spark)}/runs-{run}", f"runs_{run}"
    report = schedule.backfill(spark, objects, folder, database)
    last = report.orderBy(F.desc("run_time")).first()
    snapshot = sorted(map(str, spark.table(f"{database}.{tweets.SNAPSHOT_TABLE}").collect()))
    assert last.snapshot_rows == len(snapshot) and last.history_rows == tweets.tagged_tweets(objects, "covid19").count()
    schedule.backfill(spark, objects, folder, database)
    assert sorted(map(str, spark.table(f"{database}.{tweets.SNAPSHOT_TABLE}").collect())) == snapshot
    assert spark.table(f"{database}.{tweets.HISTORY_TABLE}").count() == 2 * last.history_rows


def test_runs_follow_local_time(spark):
    # The last hour is when summer time began in Berlin, at 01:00 UTC.
    times = ["2021-03-27 06:59:59", "2021-03-27 07:00:00", "2021-03-27 07:00:01", "2021-03-28 05:30:00"]
    found = spark.createDataFrame([(t,) for t in times], "t string").select(
        schedule.first_run(F.to_timestamp("t"), hours=(8,), zone="Europe/Berlin").cast("string"))
    assert [r[0] for r in found.collect()] == ["2021-03-27 07:00:00", "2021-03-27 07:00:00", "2021-03-28 06:00:00", "2021-03-28 06:00:00"]


def test_topics_part_two_vocabularies(spark):
    # Made-up tweets about two things, and one without a date.
    words = {"2021-01-05 10:00:00": "rain storm cloud wind thunder", "2021-02-05 10:00:00": "goal match team score league", None: "rain storm cloud"}
    rows = [(date, f"{text} @someone https://x.example/{i}") for date, text in words.items() for i in range(30 if date else 1)]
    rows += [("2021-03-05 10:00:00", f"filler{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(80)]
    found = attention.topics_over_time(spark.createDataFrame(rows, "date string, tweet string"), topics=2, words=5, passes=40).collect()
    lead = {str(r.month): set(r.words) for r in sorted(found, key=lambda r: r.share)}
    assert lead["2021-01-01"] == lead["None"] == {"rain", "storm", "cloud", "wind", "thunder"}
    assert lead["2021-02-01"] == {"goal", "match", "team", "score", "league"}
    assert attention.topics_over_time(spark.createDataFrame([], "date string, tweet string")).count() == 0


def test_parameters_from_the_command_line(spark, monkeypatch, capsys, tables):
    monkeypatch.setattr(command_line, "build_session", lambda *_: spark)
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    command_line.main(["tweets.tweet_search_export_job", tables, "--set", "hashtag=nothing-has-this-tag"])
    assert "all_hashtags" in capsys.readouterr().out
