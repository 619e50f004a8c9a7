"""The command line writes its tables where it is told to."""

from __future__ import annotations

import pytest

from lendspark.__main__ import main
from lendspark.schemas import REPORT_SCHEMAS


def test_reports_replace_those_of_an_earlier_run(spark, sf0001, tmp_path):
    counts = []
    for _ in range(2):
        main(["reports", sf0001, str(tmp_path)])
        counts.append({tag: spark.read.parquet(str(tmp_path / tag)).count() for tag in REPORT_SCHEMAS})
    assert counts[0] == counts[1] and counts[0]["RM_REPORT"] > 0


def test_matches_are_found_from_folders(spark, tmp_path):
    # Made-up query and source files for the test.
    (tmp_path / "sql").mkdir()
    (tmp_path / "code" / "deep").mkdir(parents=True)
    (tmp_path / "sql" / "watch.sql").write_text("SELECT customer, limit FROM watch")
    (tmp_path / "code" / "a.py").write_text("def total(rows):\n    return sum(rows)\n")
    (tmp_path / "code" / "deep" / "b.py").write_text("def watch(customer, limit):\n    return customer\n")
    out = str(tmp_path / "matches")
    main(["matches", str(tmp_path / "sql"), str(tmp_path / "code"), out])
    found = spark.read.option("header", True).csv(out).collect()
    assert [(r.sql_query, r.matched_file, r.matched_function) for r in found] == [
        ("watch.sql", "deep/b.py", "watch")]


def test_watchlist_command_takes_dates_and_strict_mode(spark, sf0001, tmp_path):
    dates = ["2019-01-01", "2020-01-01"]
    main(["watchlist", sf0001, *dates, str(tmp_path / "changes")])
    changes = {r.change for r in spark.read.parquet(str(tmp_path / "changes")).collect()}
    assert "entered" in changes and changes <= {"entered", "left", "stayed"}
    with pytest.raises(Exception, match="malformed number"):
        main(["watchlist", sf0001, *dates, str(tmp_path / "strict"), "--strict"])
