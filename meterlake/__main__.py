"""Run one job and write its result.

    python -m meterlake JOB ROOT OUTPUT [--format parquet] [--param key=value ...]
    spark-submit --py-files meterlake.zip meterlake/__main__.py JOB ROOT OUTPUT ...

For example::

    python -m meterlake home_meter_status /data/meters /data/reports/home \
        --param "as_of=2024-04-01 00:00:00"

JOB is the name of a job function in ``meterlake.plans``; ROOT holds the
tables as ``<name>.parquet``; OUTPUT receives the result and must not exist
yet (nothing already there is replaced).

The jobs of ``meterlake.plans.writing`` write a table or files of their own.  For
them OUTPUT is that table, which they create, extend or replace as each says::

    python -m meterlake append_new_readings /data/meters /data/meters/readings

Parameters are converted as the job's annotations say.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from meterlake.plans import jobs, writers


def _typed(job, params: dict[str, str]) -> dict:
    """Parameters as the job's annotations want them; text stays text."""
    kinds = {name: str(p.annotation) for name, p in inspect.signature(job).parameters.items()}
    numbers = {"int": int, "float": float}
    return {k: numbers.get(kinds.get(k, "").split(" |")[0], str)(v) for k, v in params.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterlake", description="Run one meterlake job.")
    parser.add_argument("job", choices=sorted(jobs() | writers()))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("output", help="where the result is written; must not exist yet, but for jobs that extend a table")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"meterlake-{args.job}").getOrCreate()
    if args.job in writers():
        write = writers()[args.job]
        print(json.dumps(write(spark, args.root, args.output, **_typed(write, params)) or {}))
        return 0
    result = jobs()[args.job](spark, args.root, **_typed(jobs()[args.job], params))
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
