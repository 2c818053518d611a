"""Run one job from the command line.

    spark-submit --py-files pricelake.zip -m pricelake fact_prices s3://bucket/tables \\
        --output s3://bucket/out/fact_prices

or, with the package importable, ``python -m pricelake <job> <tables folder>``.
Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pricelake import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricelake", description="Run one pricelake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pricelake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
