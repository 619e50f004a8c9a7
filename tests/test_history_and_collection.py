"""Watchlist changes from the catalog and in strict mode, cash flows, and the review of query columns."""

from __future__ import annotations

import ast
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lendspark import jobs
from lendspark.plans import collection, exposure_history, query_outputs, query_review
from lendspark.plans.book import latest_loans
from lendspark.sources.tables import read_table


def test_watchlist_changes_from_catalog_tables(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS lending")
    for name in ("loan", "customers"):
        read_table(spark, sf0001, name).write.mode("overwrite").saveAsTable(f"lending.{name}")
    from_catalog = jobs.watchlist_changes(spark, "catalog:lending")
    assert sorted(map(str, from_catalog.collect())) == sorted(map(str, jobs.watchlist_changes(spark, sf0001).collect()))
    assert jobs.streaming_monthly_issuance(spark, "catalog:lending").count()
    spark.sql("DROP DATABASE lending CASCADE")


def test_strict_queries_stop_on_a_malformed_number(spark, sf0001):
    for job in (jobs.watchlist_changes, jobs.high_risk_watchlist):
        with pytest.raises(Exception, match="malformed number"):
            job(spark, sf0001, strict=True).collect()


def test_later_customer_rows_change_no_past_borrower(spark, sf0001):
    from lendspark.plans.history import loans_with_borrower_as_of
    loan, customers = read_table(spark, sf0001, "loan"), read_table(spark, sf0001, "customers")
    later = customers.withColumn("updated_at", F.lit("2100-01-01").cast("timestamp")).withColumn("city", F.lit("new"))
    rows, with_later = (loans_with_borrower_as_of(loan, c).collect() for c in (customers, customers.union(later)))
    assert sorted(map(str, rows)) == sorted(map(str, with_later))


def test_cash_flows_equal_a_plain_schedule(spark, sf001, tmp_path):
    projection = {r.month_number: r for r in jobs.cashflow_projection(spark, sf001, str(tmp_path)).collect()}
    current = latest_loans(read_table(spark, sf001, "loan")).where(F.col("loan_status") == "Current")
    scheduled = collection.scheduled_loans(read_table(spark, sf001, "loan")).collect()
    aside = spark.read.parquet(f"{tmp_path}/set_aside").collect()
    assert len(scheduled) == current.count() and len(aside) == sum(r.reason is not None for r in scheduled)
    months = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for loan in scheduled:
        balance, month = loan.balance if loan.reason is None else 0, 0
        while balance:
            month += 1
            interest = balance * loan.rate
            principal = loan.installment - interest
            if month == loan.term or balance - principal < 0.01:
                principal = balance
            balance -= principal
            for place, value in enumerate((1, interest, principal, balance)):
                months[month][place] += value
    assert set(projection) == set(months)
    for month, sums in months.items():
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(projection[month][1:], sums, strict=True))


def test_exposure_history_goes_on_where_it_stopped(spark, sf0001, tmp_path):
    loan, root = read_table(spark, sf0001, "loan"), str(tmp_path / "history")
    early = loan.where("loaded_at < '2020-03-01'")

    def refresh(rows):
        found = exposure_history.refresh_exposure_history(rows, root, months_at_once=60).collect()
        return {(r.customer_id, r.month): (r.loan_count, round(r.total_outstanding or 0, 2)) for r in found}

    def commits():
        return sorted((tmp_path / "history/_commits").glob("[0-9]*.json"))

    first = refresh(early)
    # A pass that stopped before its commit record leaves files that the next run replaces.
    commits()[-1].unlink()
    assert exposure_history.read_exposure_history(spark, root).count() < len(first)
    assert refresh(early) == first
    whole, finished = refresh(loan), commits()
    assert {key: state for key, state in whole.items() if key[1] < "2020-03"} == first
    assert refresh(loan) == whole and commits() == finished
    latest = {customer: state for (customer, _), state in sorted(whole.items(), key=lambda item: item[0][1])}
    live = {r.customer_id: (r.loan_count, round(r.total_outstanding or 0, 2))
            for r in jobs.streaming_customer_exposure(spark, sf0001).collect()}
    assert {customer: state for customer, state in latest.items() if state[0]} == live


LOAN, CUSTOMERS = (set(query_review.TABLE_COLUMNS[t]) for t in ("loan", "customers"))


@pytest.mark.parametrize(("query", "loan", "customers"), [
    ("SELECT Grade, term FROM loan -- dti\nORDER BY grade DESC", {"grade", "term"}, None),
    ("select * from `lake.raw.loan` where 1 = (select count(*) from customers)", LOAN, set()),
    ("SELECT l.*, c.city FROM db.loan AS l JOIN customers c ON l.customer_id = c.customer_id", LOAN, {"customer_id", "city"}),
    ("WITH x AS (SELECT city FROM customers) SELECT * FROM x JOIN y ON x.a * 2 = y.b", None, {"city"}),
    ("SELECT x.* FROM (SELECT a, customers.* FROM customers) x", None, CUSTOMERS),
    ("SELECT dti FROM loans", None, None), ("", None, None),
])
def test_fetched_columns(query, loan, customers):
    expected = {("loan", c) for c in loan or ()} | {("customers", c) for c in customers or ()}
    assert query_review.fetched_columns(query) == expected


def test_review_names_columns_that_the_matched_function_never_reads(spark, sf001):
    rows = jobs.query_column_review(spark, sf001).collect()
    matched = {r.sql_query: r for r in jobs.retrieval_report(spark, sf001).collect()}
    texts = {r.name: r.text for r in read_table(spark, sf001, "query_texts").collect()}
    sources = {(r.path, r.lineno): r.source for r in jobs.extract_functions(spark, sf001).collect()}
    expected = set()
    for name, match in matched.items():
        place = match.matched_file, match.matched_lineno
        read = {n.value for n in ast.walk(ast.parse(sources[place])) if isinstance(n, ast.Constant)}
        expected |= {(name, *c, *place) for c in query_review.fetched_columns(texts[name]) if c[1] not in read}
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


@pytest.mark.parametrize(("query", "names", "hidden"), [
    ("SELECT a, l.b AS X, f(x) y, COUNT(*), a + b, x IS NULL, CASE WHEN a THEN b END, 1.5 half FROM loan l",
     {"a", "x", "y", "half"}, None),
    ("WITH loan AS (SELECT * FROM loan), b AS (SELECT l.*, 1 AS n FROM loan l) SELECT * EXCEPT (dti, n) FROM b;",
     LOAN - {"dti"}, None),
    ("SELECT * FROM (SELECT City, state FROM `a-1.b.customers`) c -- , term", {"city", "state"}, None),
    ("SELECT c.* FROM a-1.b.customers AS c, elsewhere", CUSTOMERS, None),
    ("SELECT * FROM loan JOIN customers USING (customer_id) WHERE x = ')'", LOAN | CUSTOMERS, None),
    ("SELECT e.* EXCEPT (a), dti FROM loan, elsewhere e", {"dti"}, {"a"}),
    ("(SELECT a FROM x) UNION ALL SELECT * FROM loan", {"a"}, None), ("SELECT 1 AS one EXCEPT SELECT 2", {"one"}, None),
    ("WITH t(a, b) AS (SELECT 1, 2) SELECT * FROM t ORDER BY c", {"a", "b"}, None),
])
def test_delivered_columns(query, names, hidden):
    outputs = query_outputs.delivered_columns(query)
    assert (outputs.names, outputs.hidden) == (names, hidden)


def test_texts_that_are_no_query_deliver_nothing_known():
    assert [query_outputs.delivered_columns(text) for text in ("", "-- SELECT a", "DROP TABLE loan", "SELECT (a")] == [None] * 4


def test_looked_up_names():
    source = """def f(x, name):
    x["Grade"] = x["Term"] + x[name] + x[0]
    del x["desc"]
    x["dti"] += 1
    return x.get("city", "purpose"), f(x)["state"], x.pop("title"), [r.get("zip_code") for r in x["rows"]]
"""
    assert query_outputs.looked_up_names(source) == {"term", "city", "state", "zip_code", "rows"}


def test_check_covers_every_name_that_a_matched_function_looks_up(spark, sf001):
    rows = jobs.consumer_column_check(spark, sf001).collect()
    matched = {r.sql_query: (r.matched_file, r.matched_lineno) for r in jobs.retrieval_report(spark, sf001).collect()}
    texts = {r.name: r.text for r in read_table(spark, sf001, "query_texts").collect()}
    sources = {(r.path, r.lineno): r.source for r in jobs.extract_functions(spark, sf001).collect()}
    # These queries all select b.*, which stands for the loan columns and two of the borrower, and two more.
    delivered = LOAN | {"customer_name", "employer", "v1", "n"}
    assert all("SELECT B.*, A.V1, A.N" in text.upper() for text in texts.values())
    expected = {(name, column, column in delivered, *place) for name, place in matched.items()
                for column in query_outputs.looked_up_names(sources[place])}
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


@pytest.mark.parametrize("check", [query_review.unread_columns, query_outputs.looked_up_columns])
def test_matched_functions_are_checked_in_small_batches(spark, check):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    check(spark.createDataFrame([], "sql_query string, query_text string, source string, matched_path string, matched_lineno int"))
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 2000


def test_loans_of_one_small_file_are_counted_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(exposure_history, "LOANS_IN_TASK", 10)
    book = spark.createDataFrame([(n, "a", 2.0, 24000, None) for n in range(35)], exposure_history.BOOK_SCHEMA).coalesce(1)
    changes = exposure_history._changes(book, 24000, 24002)
    assert [tuple(row) for row in changes.collect()] == [("a", "2000-01", 35, 70.0)]
    assert "hashpartitioning(loan_id" in changes._jdf.queryExecution().toString()
