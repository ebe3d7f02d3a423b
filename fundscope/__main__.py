"""Command line: ``python -m fundscope JOB DATA_DIR [--out PATH] [--show N] [--param k=v ...]``.

Runs one job on a data folder (one ``<table>.parquet`` per table) and either shows
rows or writes the result as Parquet. Under ``spark-submit`` the submitted session
is used; otherwise a local one is started.
"""

from __future__ import annotations

import argparse
import ast

from pyspark.sql import SparkSession

from fundscope.jobs import JOBS, run
from fundscope.session import build_session


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="fundscope", description="Run a fundscope job on a data folder.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("data_dir")
    p.add_argument("--out", help="write the result here as Parquet instead of showing it")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    p.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    args = p.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    params = dict(kv.split("=", 1) for kv in args.param)
    df = run(spark, args.job, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
