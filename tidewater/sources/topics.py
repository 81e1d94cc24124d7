"""Message-bus sources.

``read_topic`` subscribes to a Kafka topic (the connector package must be
on the classpath). ``replay_topic`` streams archived records with the same
columns from Parquet files, so every downstream job runs unchanged on
either source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.text import decode_payload
from tidewater.schemas import MESSAGE_SCHEMA

FETCH_MAX_BYTES = 50 * 1024 * 1024
PARTITION_FETCH_MAX_BYTES = 1024 * 1024


def topic_options(servers: str, topics: str | list[str], start: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Kafka source options: subscription, start offsets, fetch limits and an optional batch bound."""
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": subscribe,
        "startingOffsets": start,
        "kafka.fetch.max.bytes": str(FETCH_MAX_BYTES),
        "kafka.max.partition.fetch.bytes": str(PARTITION_FETCH_MAX_BYTES),
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_topic(spark: SparkSession, servers: str, topics: str | list[str], start: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream records of one or more Kafka topics from the earliest or latest offset."""
    options = topic_options(servers, topics, start, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load()


def stream_glob(path: str) -> str:
    """A path a file stream can watch: a directory as is, a single local file as a one-file glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def replay_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of Parquet files (a directory, glob or single file) as they appear."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def replay_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream archived topic records (Kafka record columns) from Parquet files."""
    return replay_parquet(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def decoded_records(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text, with topic, partition, offset and time."""
    return records.select(
        decode_payload("key").alias("key"), decode_payload("value").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )
