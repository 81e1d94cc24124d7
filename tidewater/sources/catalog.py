"""Catalog tables: databases, typed tables, overwrite, append and safe replace.

Tables are native ``USING`` data source tables, so no Hive support is
needed. Databases are created with an explicit location on shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import shared_dir


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database if it does not exist yet; return its name."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return name


def run_database(spark: SparkSession, label: str) -> str:
    """A new database for one run, located below the shared directory."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    return ensure_database(spark, name, f"{shared_dir(spark)}/warehouse/{name}.db")


def create_delimited_table(spark: SparkSession, name: str, ddl: str, location: str, *,
                           header: bool = False, multiline: bool = False) -> None:
    """Declare a typed table over comma-delimited text files, idempotently.

    The files stay where they are; a header line is skipped when ``header``.
    Set ``multiline`` only when quoted fields may hold line breaks: it makes
    every file a single read task.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING csv "
        f"OPTIONS (header '{str(header).lower()}', sep ',', quote '\"', escape '\"', "
        f"multiLine '{str(multiline).lower()}') LOCATION '{location}'"
    )


def create_table(spark: SparkSession, name: str, ddl: str, fmt: str = "orc") -> None:
    """Declare an empty managed table if it does not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}")


def load_table(df: DataFrame, name: str) -> None:
    """Replace a declared table's contents with ``df`` (columns by position)."""
    df.write.insertInto(name, overwrite=True)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(name)


def write_table(df: DataFrame, name: str, fmt: str = "parquet", *,
                partition_by: list[str] | None = None) -> None:
    """Create or replace a table in the given format."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def append_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Add rows to a history table, creating it on first use."""
    df.write.mode("append").format(fmt).saveAsTable(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether a catalog table exists."""
    return spark.catalog.tableExists(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Replace a table through a staging copy.

    ``df`` may read ``name`` itself. The new rows go to a staging table first
    (named for this run, so nothing else is ever touched); the old table is
    renamed to a backup, the staging table takes its name, and the backup is
    dropped only once the swap has finished.
    """
    run = uuid.uuid4().hex[:10]
    staging, backup = f"{name}__staging_{run}", f"{name}__backup_{run}"
    write_table(df, staging, fmt)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {backup}")
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
        spark.sql(f"DROP TABLE {backup}")
    else:
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")


def rewrite_table(spark: SparkSession, name: str, fn: Callable[[DataFrame], DataFrame],
                  fmt: str = "parquet") -> None:
    """Replace a table with a transformation of itself, through a staging copy."""
    replace_table(spark, fn(spark.table(name)), name, fmt)


def preview(df: DataFrame, n: int = 20, order: list | None = None) -> DataFrame:
    """The first n rows in the given order, printed untruncated and returned."""
    head = df.orderBy(*order).limit(n) if order else df.limit(n)
    head.show(n, truncate=False)
    return head


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a SQL setting for the duration of a block, then restore the previous value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
