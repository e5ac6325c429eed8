"""Run one job from the command line.

    spark-submit --py-files keyframes.zip keyframes/cli.py movies.movie_rating_stats /data/movielens \
        --output /data/out/movie_rating_stats

The job is named ``<module>.<function>`` with the module taken from
``keyframes.plans`` (``movies``, ``cells``, ``loads``, ``notes``, ``accounts``, ``viewers``)
or ``streams`` for ``keyframes.streaming.jobs``. Its result is written as
Parquet to ``--output``, or a sample is printed when no output is given.
"""

from __future__ import annotations

import argparse
import importlib

_MODULES = {
    "movies": "keyframes.plans.movies",
    "cells": "keyframes.plans.cells",
    "loads": "keyframes.plans.loads",
    "notes": "keyframes.plans.notes",
    "accounts": "keyframes.plans.accounts",
    "viewers": "keyframes.plans.viewers",
    "streams": "keyframes.streaming.jobs",
}


def resolve(job: str):
    module, _, function = job.partition(".")
    if module not in _MODULES or not function:
        raise SystemExit(f"unknown job {job!r}; use <module>.<function> with module one of {sorted(_MODULES)}")
    return getattr(importlib.import_module(_MODULES[module]), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. movies.movie_rating_stats")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (the folder must not exist)")
    parser.add_argument("--run", help="name of a stream job's run; the same name goes on where that run stopped")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session_for_submit()
    result = job(spark, args.data_dir, **({"run": args.run} if args.run else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def build_session_for_submit():
    """The session spark-submit configured, with the recommended settings where unset."""
    from pyspark.sql import SparkSession

    from keyframes.session import RECOMMENDED_CONF

    spark = SparkSession.builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.ui.enabled" and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


if __name__ == "__main__":
    main()
