"""File readers and writers: headed CSV and JSON lines.

The CSV dialect is the common export one: comma separators, fields with a
comma, quote or line break enclosed in double quotes, and a quote inside a
field escaped by doubling it. Pass a schema on every production read; the
``infer`` path costs an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"'}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, *,
             header: bool = True, infer: bool = False, multiline: bool = False) -> DataFrame:
    """Read CSV files.

    Without a schema every column is a string named by the header, or typed
    by inference when ``infer`` is set. ``multiline`` keeps quoted line breaks
    inside one field; it makes each file a single read task, so land many
    files rather than one large one when fields may hold line breaks.
    Leading and trailing spaces inside fields are kept.
    """
    reader = (spark.read.options(**_CSV_DIALECT)
              .option("header", header)
              .option("multiLine", multiline)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, *, header: bool = True, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Write UTF-8 CSV in the same dialect, replacing earlier output by default."""
    (df.write.mode(mode).partitionBy(*partition_by).options(**_CSV_DIALECT)
     .option("header", header)
     .option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared (possibly nested) schema.

    Unknown fields are ignored; a line that is not valid JSON gives a row of
    nulls instead of failing the job.
    """
    return (spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
            .json(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON lines; timestamps as ISO-8601 text with microseconds and zone."""
    (df.write.mode(mode)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreNullFields", True)
     .json(path))
