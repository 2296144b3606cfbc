"""The whole analysis from two CSV files: ``python -m cohortlens``, or this file given to ``spark-submit``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cohortlens.plans.files import impact_from_files


def main(arguments: list[str] | None = None) -> None:
    """Write the impact table and the chart series of every county, and print the table's first rows."""
    parser = argparse.ArgumentParser(prog="cohortlens", description=main.__doc__)
    parser.add_argument("cases", help="path of the case reports, CSV files without a header")
    parser.add_argument("vaccinations", help="path of the vaccination feed, CSV files without a header")
    parser.add_argument("output", help="folder for the results; those of an earlier run are replaced")
    parser.add_argument("--show", type=int, default=20, metavar="ROWS", help="rows of the impact table to print")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("cohortlens").getOrCreate()
    impact = impact_from_files(spark, chosen.cases, chosen.vaccinations, chosen.output)
    impact.orderBy("dimension", "county").show(chosen.show, truncate=False)


if __name__ == "__main__":
    main()
