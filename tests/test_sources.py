"""Source options and readers that the larger jobs do not exercise directly.

Broker addresses and rows in this module are made up for the tests.
"""

from __future__ import annotations

import uuid

from tidewater.session import shared_dir
from tidewater.sources import catalog, files
from tidewater.sources.topics import FETCH_MAX_BYTES, PARTITION_FETCH_MAX_BYTES, topic_options


def test_topic_options_replay_from_earliest_with_fetch_limits():
    opts = topic_options("broker:9092", "track-mentions")
    assert opts["subscribe"] == "track-mentions"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.fetch.max.bytes"] == str(FETCH_MAX_BYTES) == str(50 * 1024 * 1024)
    assert opts["kafka.max.partition.fetch.bytes"] == str(PARTITION_FETCH_MAX_BYTES) == str(1024 * 1024)
    assert opts["failOnDataLoss"] == "true"


def test_topic_options_latest_for_several_topics():
    opts = topic_options("broker:9092", ["a", "b"], start="latest", max_offsets_per_trigger=100000)
    assert opts["subscribe"] == "a,b" and opts["startingOffsets"] == "latest"
    assert opts["maxOffsetsPerTrigger"] == "100000"


def test_csv_inferred_types(spark):
    path = f"{shared_dir(spark)}/infer-{uuid.uuid4().hex[:8]}"
    rows = [("C1", 3, 1.5, 12345678901), ("C2", -1, 0.0, None)]
    files.write_csv(spark.createDataFrame(rows, "code string, quantity int, price double, customer bigint"), path)
    back = files.read_csv(spark, path, infer=True)
    assert dict(back.dtypes) == {"code": "string", "quantity": "int", "price": "double", "customer": "bigint"}
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=str)


def test_append_creates_then_adds(spark):
    database = catalog.run_database(spark, "append_test")
    name = f"{database}.history"
    df = spark.createDataFrame([(1,)], "x int")
    catalog.append_table(df, name)
    catalog.append_table(df, name)
    assert catalog.read_table(spark, name).count() == 2


def test_preview_is_ordered_and_bounded(spark):
    df = spark.createDataFrame([(i,) for i in range(50, 0, -1)], "x int")
    from pyspark.sql import functions as F

    assert [r.x for r in catalog.preview(df, 20, [F.col("x")]).collect()] == list(range(1, 21))
