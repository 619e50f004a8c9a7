"""Run the nightly reports, watchlist changes, or the match of SQL queries with code from the command line.

TABLES is a folder with loan.parquet and customers.parquet, or "catalog:" and a schema of the catalog.

reports TABLES OUTPUT: write the seven reports.
watchlist TABLES BEFORE AFTER OUTPUT: write who entered, left or stayed on the watchlist between
two dates (YYYY-MM-DD, UTC). With --strict, a malformed number stops the run.
matches QUERIES CODE OUTPUT: for each SQL file in folder QUERIES find the closest
function among the Python files below folder CODE, and write the matches as CSV.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from lendspark import jobs
from lendspark.plans import retrieval
from lendspark.sources.text_corpus import scan_text_corpus


def _date(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d").replace(tzinfo=timezone.utc)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lendspark", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True)
    for command, folders in {"reports": ["tables", "output"], "matches": ["queries", "code", "output"]}.items():
        added = commands.add_parser(command)
        for folder in folders:
            added.add_argument(folder)
    watchlist = commands.add_parser("watchlist")
    watchlist.add_argument("tables")
    watchlist.add_argument("before", type=_date)
    watchlist.add_argument("after", type=_date)
    watchlist.add_argument("output")
    watchlist.add_argument("--strict", action="store_true")
    chosen = parser.parse_args(arguments)

    spark = SparkSession.builder.appName(f"lendspark {chosen.command}").getOrCreate()
    if chosen.command == "reports":
        jobs.run_all_reports(spark, chosen.tables, chosen.output).show()
    elif chosen.command == "watchlist":
        jobs.watchlist_changes(spark, chosen.tables, chosen.before, chosen.after, chosen.strict).write.mode(
            "overwrite").parquet(chosen.output)
    else:
        retrieval.retrieval_report(
            scan_text_corpus(spark, chosen.queries),
            scan_text_corpus(spark, chosen.code, "*.py", recursive=True, key="file"), chosen.output)


if __name__ == "__main__":
    main()
