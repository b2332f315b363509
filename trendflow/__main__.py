"""Run one job over a data folder and write its result: ``python -m trendflow JOB DATA_DIR OUT``.

``JOB`` is ``module.function`` under ``trendflow.plans`` (for example
``rsvp_trends.tumbling_topic_counts``); the result is written as Parquet to ``OUT``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from trendflow.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m trendflow", description=__doc__)
    parser.add_argument("job", help="module.function under trendflow.plans")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out", help="where to write the result (Parquet)")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the result")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"trendflow.plans.{module}"), name)
    spark = configure(SparkSession.builder.appName(f"trendflow {args.job}").getOrCreate())
    job(spark, args.data_dir).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
