"""End-to-end jobs: reruns, history and snapshot, table replacement and file round trips."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from tidewater.plans import covid, retail, tweets
from tidewater.schemas import TWEET_OBJECT_SCHEMA
from tidewater.session import read_input, shared_dir
from tidewater.sources import catalog, files


def test_covid_load_replaces_on_rerun(spark, tables):
    raw = read_input(spark, tables, "covid_daily")
    database = catalog.run_database(spark, "covid_test")
    name = covid.load_covid(spark, raw, database)
    covid.load_covid(spark, raw, database)
    assert spark.table(name).count() == raw.count()
    assert os.path.exists(f"{tables}/covid_daily.parquet")


def test_tweet_batch_rerun_doubles_history_keeps_snapshot(spark, tables):
    batch = read_input(spark, tables, "tweet_rows")
    database = catalog.run_database(spark, "tweets_test")
    first = sorted(tuple(r) for r in tweets.batch_job(spark, batch, database).collect())
    second = sorted(tuple(r) for r in tweets.batch_job(spark, batch, database).collect())
    assert first == second
    assert spark.table(f"{database}.{tweets.HISTORY_TABLE}").count() == 2 * batch.count()
    assert spark.table(f"{database}.total_tweet_id").count() <= 1
    assert spark.table(f"{database}.highest_lang_tweet").count() == 1


def test_language_count_has_no_row_for_absent_language(spark, tables):
    snapshot = tweets.tweet_snapshot(tweets.clean_tweets(read_input(spark, tables, "tweet_rows")))
    assert tweets.language_count(snapshot, "xx").count() == 0
    assert tweets.peak_language_day(snapshot, "xx").count() == 0


def test_repeated_merge_is_a_no_op(spark, tables):
    database = catalog.run_database(spark, "upsert_test")
    table = f"{database}.snap"
    batch = tweets.clean_tweets(read_input(spark, tables, "tweet_rows").limit(200))
    tweets.merge_batch(spark, batch, table)
    once = sorted(tuple(r) for r in spark.table(table).collect())
    tweets.merge_batch(spark, batch, table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == once


def test_merge_keeps_tweets_without_a_month(spark):
    # Made-up tweets whose dates are empty, missing or malformed, in two batches.
    database = catalog.run_database(spark, "undated_test")
    table = f"{database}.snap"
    columns = ", ".join(f"{c} string" for c in tweets.CLEAN_COLUMNS)
    for user in ("a", "b", "b"):
        batch = [(date, "text", user, None, "1", "en") for date in ("", None, "soon", "2021-13-01")]
        tweets.merge_batch(spark, spark.createDataFrame(batch, columns), table)
    assert spark.table(table).count() == 8


def test_replace_table_through_staging(spark):
    database = catalog.run_database(spark, "replace_test")
    name = f"{database}.t"
    catalog.write_table(spark.createDataFrame([(1,), (1,), (2,)], "x int"), name)
    catalog.rewrite_table(spark, name, lambda df: df.distinct())
    assert sorted(r.x for r in spark.table(name).collect()) == [1, 2]
    leftovers = [t.name for t in spark.catalog.listTables(database) if "__" in t.name]
    assert leftovers == []


def test_reports_job_rerun_gives_same_rows(spark, tables):
    raw = read_input(spark, tables, "retail_lines")
    database = catalog.run_database(spark, "retail_test")
    first = sorted(tuple(r) for r in retail.reports_job(spark, raw, database).collect())
    assert sorted(tuple(r) for r in retail.reports_job(spark, raw, database).collect()) == first
    assert [r[0] for r in first] == sorted(["top_item", "top_stock", "peak_day", "top_country", "lowest_country"])


def blank_as_null(rows):
    return sorted((tuple(v if v != "" else None for v in r) for r in rows), key=repr)


def test_csv_round_trip_keeps_awkward_fields(spark):
    # Made-up rows for the test: quotes, commas, line feeds, tabs and edge spaces inside fields.
    rows = [("a,b", ' "q" ', "line\nfeed", "\ttab "), (None, "", "x", "y"), ("plain", "z", None, "w")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = f"{shared_dir(spark)}/csv-{uuid.uuid4().hex[:8]}"
    files.write_csv(df, path)
    back = files.read_csv(spark, path, multiline=True)
    assert back.columns == ["a", "b", "c", "d"]
    assert blank_as_null(back.collect()) == blank_as_null(rows)


def test_json_reader_tolerates_a_bad_line(spark):
    path = f"{shared_dir(spark)}/json-{uuid.uuid4().hex[:8]}"
    os.makedirs(path.replace("file:", ""), exist_ok=True)
    with open(path.replace("file:", "") + "/part.json", "w") as fh:
        fh.write('{"id": 1, "full_text": "hi", "extra": 5, "user": {"screen_name": "a"}}\n')
        fh.write("{not json\n")
    got = files.read_json_lines(spark, path, TWEET_OBJECT_SCHEMA).orderBy(F.col("id").asc_nulls_last()).collect()
    assert got[0].id == 1 and got[0].user.screen_name == "a"
    assert got[1].id is None and got[1].full_text is None


def test_results_survive_repartitioning(spark, odd_tables):
    raw = read_input(spark, odd_tables, "retail_lines")
    once = sorted(map(tuple, retail.clean_sales(raw).collect()), key=repr)
    again = sorted(map(tuple, retail.clean_sales(raw.repartition(7, "country")).collect()), key=repr)
    assert once == again
    rows = read_input(spark, odd_tables, "tweet_rows")
    first = sorted(map(tuple, tweets.tweet_snapshot(tweets.clean_tweets(rows)).collect()), key=repr)
    shuffled = sorted(map(tuple, tweets.tweet_snapshot(tweets.clean_tweets(rows.repartition(5))).collect()), key=repr)
    assert first == shuffled


def test_ranking_has_one_row_per_catalogue_row(spark, odd_tables):
    from tidewater.plans import mentions, tracks

    catalogue = read_input(spark, odd_tables, "track_catalog")
    mentioned = mentions.dedupe_mentions(mentions.parse_mentions(read_input(spark, odd_tables, "mention_messages")))
    ranking = tracks.popular_tracks(tracks.clean_tracks(catalogue), mentioned)
    assert ranking.count() == catalogue.count()
    totals = [r.total for r in ranking.collect()]
    assert totals == sorted(totals, reverse=True)
