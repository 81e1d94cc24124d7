"""Run one job or report from the command line.

    python -m tidewater retail.retail_reports_job /data/tables [--out /data/out/reports] [--master local[8]]
    python -m tidewater warehouse.refresh --set folder=/data/csv --set retail=shop
    python -m tidewater live.count_topic_words --set servers=host:9092 --set topics=track-mentions --set folder=/data/words

The first argument names a function in ``tidewater.plans``. Reports take a
folder of tables; other parameters are given by name with ``--set``. The
result is written as Parquet to ``--out`` (replacing earlier output) or,
without ``--out``, its first rows are shown. Streams run until stopped.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql.streaming import StreamingQuery

from tidewater.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named job and write or show its result."""
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function inside tidewater.plans, e.g. covid.covid_statistics_job")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="another parameter of the job, as text")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master; omit under spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidewater.plans.{module_name}"), function_name)
    spark = build_session(args.master, f"tidewater {args.job}")
    result = job(spark, *[args.tables] if args.tables else [], **dict(setting.split("=", 1) for setting in args.set))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
