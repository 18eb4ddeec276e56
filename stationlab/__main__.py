"""Run one named job and write its result as Parquet.

    python -m stationlab JOB DATA_DIR OUT_DIR [--master local[*]]

``JOB`` is any job of :mod:`stationlab.plans` (for example
``region_season_rain_summary`` or ``rain_model_evaluation``); ``DATA_DIR``
holds the station tables. The session must name a shared
``spark.checkpoint.dir`` (spark-defaults or ``--conf``) for jobs that cut
lineage or persist outputs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stationlab.plans import enrich, features, ingest, profiling

JOB_MODULES = (profiling, enrich, ingest, features)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stationlab", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    builder = SparkSession.builder.appName(f"stationlab-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main(sys.argv[1:])
