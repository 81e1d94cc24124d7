"""From raw documents to token files for training, in five stages.

Every stage takes (spark, docs, tables folder) and returns a DataFrame. All but
the last return documents with the columns they came with, so stages can be
left out or run on their own. ``run`` stores each stage's result before the
next one reads it; a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, jobs, mixing, near_duplicates, quality
from tidewater.session import read_input, scratch_path

#: Rows that Spark hands to Python at a time. They hold whole texts, so its usual 10,000 fill much memory on both sides.
BATCH = 1000


def _in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with batches of ``BATCH`` rows; the session keeps that setting, as the result is computed later."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)
        return stage(spark, docs, tables)
    return run


@_in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the rule ensemble, learned from the labelled ones, does not reject."""
    model = quality.train(docs, read_input(spark, tables, "labels"))
    return quality.score_quality(docs, model).where(F.col("predicted") == 1).select("row.*")


@_in_small_batches
def keep_distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


@_in_small_batches
def keep_clean(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaks(docs, read_input(spark, tables, "benchmark"))


@_in_small_batches
def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A mix of 150% of the words, sources weighing 5, 2, 1 in turn: documents stand in it up to twice or not at all."""
    return mixing.mixed_documents(mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5))


@_in_small_batches
def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token files of the mix: per document where its ids start, how many there are and their checksum."""
    return jobs.encoded(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark leaks", keep_clean),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take the documents through all stages and return the last one's result."""
    docs = read_input(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
