"""Idempotent micro-batch output: one folder per batch id, read back as the latest value per key.

``foreachBatch`` runs a batch again after a failure, so every batch writes
to its own ``batch_id=N`` folder in overwrite mode: a retried batch
replaces its own output instead of adding to it. For update-mode
aggregations each batch holds the new values of the keys it changed, so the
current table is the row of each key with the largest batch id.
``publish_latest`` writes that table for other jobs to read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tidewater.sources import catalog


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def show_batch(batch: DataFrame, rows: int = 20) -> None:
    """Print a stored batch's first ``rows`` rows untruncated, and how many more there are."""
    batch.show(rows, truncate=False)
    more = batch.count() - rows
    if more > 0:
        print(f"and {more} more rows")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch outputs under ``path``, with their ``batch_id``; empty when nothing was written yet."""
    columns = f"{schema}, batch_id long"
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current value of every key: its row from the newest batch that changed it. Null keys are equal."""
    batches = read_batches(spark, path, schema)
    values = [c for c in batches.columns if c not in (*keys, "batch_id")]
    newest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def publish_latest(spark: SparkSession, path: str, keys: list[str], schema: str, table: str) -> DataFrame:
    """Write the current value of every key as a Parquet table, replacing the earlier one, and return it."""
    catalog.write_table(read_latest(spark, path, keys, schema), table)
    return spark.table(table)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_batches(df: DataFrame, path: str, checkpoint: str, *, output_mode: str = "append",
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  then: Callable[[DataFrame], None] | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start a stream whose (optionally transformed) micro-batches land idempotently under ``path``.

    ``then`` is called with each batch as it was stored. Without
    ``processing_time`` the query processes what is available now and stops.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch) if transform else batch
        write_batch(result, path, batch_id)
        if then:
            then(batch.sparkSession.read.schema(result.schema).parquet(f"{path}/batch_id={batch_id}"))

    writer = df.writeStream.outputMode(output_mode).foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
