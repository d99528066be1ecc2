"""Run one job by name: ``python -m cohortkit <job> <data_dir> [--show N | --out PATH]``.

``--out`` writes the result as Parquet (overwriting); otherwise the first
rows are printed.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortkit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    from cohortkit.plans.catalog import jobs

    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(catalog)))
        return 0
    if args.job not in catalog or not args.data_dir:
        parser.error("give a job name (see --list) and a folder of Parquet tables")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cohortkit-{args.job}").getOrCreate()
    df = catalog[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
