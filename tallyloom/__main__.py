"""Run one job from the command line.

    python -m tallyloom titles.top_titles /data/tables n=15 --show 20 --local '*'
    spark-submit tallyloom/__main__.py links.league_ranks /data/tables league=3 --out /data/out/ranks

The job is ``<module>.<function>`` of ``tallyloom.plans``; ``key=value`` pairs become
keyword parameters (integers are converted). ``--out`` writes the result as Parquet into
a new folder; otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

from pyspark.sql import SparkSession

if not __package__:  # run as a file, as spark-submit does: the package lies one folder up
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tallyloom.session import local_session


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyloom")
    parser.add_argument("job", help="module.function in tallyloom.plans, e.g. titles.top_titles")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("params", nargs="*", help="keyword parameters as key=value")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--local", metavar="CORES", help="run on a local session with this many cores (or *)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    module = importlib.import_module(f"tallyloom.plans.{module_name}")
    job = getattr(module, function_name)
    kwargs = dict(p.split("=", 1) for p in args.params)
    if args.local:
        spark = local_session(cores=args.local)
    else:
        # Under spark-submit the master and resources come from the submission.
        spark = SparkSession.builder.appName(f"tallyloom {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
