"""Run one job from the command line.

    python -m rancor text.class_balance /data/comments-2024
    python -m rancor activity.flag_rate_by_forum /data/comments-2024 --out /data/reports/flag_rate

The first argument names a job as ``<module>.<function>`` under
``rancor.plans`` (for example ``evaluation.roc_auc`` or
``models.toxicity_end_to_end``); the second is the folder holding the tables.
Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet, replacing earlier output.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rancor", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under rancor.plans, e.g. text.class_balance")
    parser.add_argument("folder", help="folder holding comments.parquet, forums.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must look like <module>.<function>, e.g. text.class_balance")
    job = getattr(importlib.import_module(f"rancor.plans.{module_name}"), function_name)

    spark = SparkSession.builder.appName(f"rancor {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
