"""Run one job and write its result.

    spark-submit -m keyforge <module>.<job> <input_dir> <output_path> [--format parquet]
    python -m keyforge ledger.ledger_account_summary /data/bank /out/summary

``<module>`` is one of the modules in ``keyforge.plans``; ``<job>`` is a
function of ``(spark, base_dir)`` in it.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="keyforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.job, for example ledger.ledger_account_summary")
    parser.add_argument("input_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    args = parser.parse_args(argv)

    module_name, _, job_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"keyforge.plans.{module_name}"), job_name)
    spark = SparkSession.builder.appName(f"keyforge {args.job}").getOrCreate()
    job(spark, args.input_dir).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
