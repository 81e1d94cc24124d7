"""A user holding a third of all messages: results stay exact and per-user work is split before the shuffle.

The hot user is made up for the test: every third stored message is rewritten to name it.
"""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from expected_sql import assert_same_rows
from tidewater.plans import mentions, streams, tracks


@pytest.fixture(scope="module")
def skewed_tables(spark, tables):
    folder = tempfile.mkdtemp(prefix="skewed-tables-")
    messages = spark.read.parquet(f"{tables}/mention_messages.parquet")
    hot = (F.col("offset") % 3) == 0
    rewritten = F.regexp_replace(F.col("value").cast("string"), r"^([^|]*)\|[^|]*", "$1|b'hot_user'").cast("binary")
    skewed = messages.withColumn("value", F.when(hot & F.col("value").isNotNull(), rewritten).otherwise(F.col("value")))
    skewed.coalesce(1).write.parquet(f"{folder}/mention_messages.parquet")
    spark.read.parquet(f"{tables}/track_catalog.parquet").coalesce(1).write.parquet(f"{folder}/track_catalog.parquet")
    yield folder
    shutil.rmtree(folder)


def test_hot_user_reports_stay_exact(spark, skewed_tables):
    per_user = mentions.mentions_per_user(spark, skewed_tables)
    top = per_user.orderBy(F.col("mentions").desc()).first()
    total = spark.read.parquet(f"{skewed_tables}/mention_messages.parquet").count()
    assert top.username == "hot_user" and top.mentions > total / 4
    assert_same_rows(per_user, skewed_tables, mentions.MENTIONS_PER_USER_SQL)
    assert_same_rows(mentions.mentions_unknown_tracks(spark, skewed_tables), skewed_tables,
                     mentions.MENTIONS_UNKNOWN_TRACKS_SQL)
    assert_same_rows(tracks.artist_mention_counts(spark, skewed_tables), skewed_tables, tracks.ARTIST_MENTION_COUNTS_SQL)


def test_hot_user_sessions_stay_exact(spark, skewed_tables):
    assert_same_rows(streams.stream_user_sessions(spark, skewed_tables), skewed_tables, streams.STREAM_USER_SESSIONS_SQL)


def test_per_user_counts_aggregate_before_the_shuffle(spark, skewed_tables):
    plan = mentions.mentions_per_user(spark, skewed_tables)._jdf.queryExecution().executedPlan().toString()
    lines = [line.strip() for line in plan.split("\n")]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(username" in line)
    assert "Aggregate" in lines[exchange + 1] and "partial_" in lines[exchange + 1]
