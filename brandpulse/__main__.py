"""Run one job from the command line and store its result as Parquet.

    python -m brandpulse table_priority_report /data/panel /data/out/priority \\
        --checkpoint-dir hdfs:///shared/checkpoints

Options given as ``--option name=value`` are passed to the job (numbers are
converted, comma-separated values become lists); ``owner=...`` picks the
owner of risk jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from brandpulse.plans import (
    app_jobs,
    delivery_jobs,
    history_jobs,
    request_jobs,
    table_jobs,
    upload_jobs,
    version_jobs,
    workbook_jobs,
)
from brandpulse.streaming import current_reports
from brandpulse.streaming import jobs as stream_jobs

MODULES = [
    table_jobs,
    workbook_jobs,
    upload_jobs,
    app_jobs,
    delivery_jobs,
    request_jobs,
    history_jobs,
    version_jobs,
    stream_jobs,
    current_reports,
]


def available_jobs() -> dict:
    """Every public job function: it takes (spark, source_dir, ...) and returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    if "," in text:
        return [_value(part) for part in text.split(",")]
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="brandpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--checkpoint-dir", help="shared folder for staged tables, if the session has none")
    parser.add_argument("--option", action="append", default=[], help="name=value passed to the job")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"brandpulse {args.job}").getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    options = dict(opt.split("=", 1) for opt in args.option)
    result = jobs[args.job](spark, args.source_dir, **{k: _value(v) for k, v in options.items()})
    result.write.parquet(args.output)
    print(f"{args.job}: wrote {spark.read.parquet(args.output).count()} rows to {args.output}")


if __name__ == "__main__":
    main()
