"""Approximate aggregates within their stated error, and retrieval round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendspark.functions.parsing import parse_number
from lendspark.operators import encoder
from lendspark.plans import book
from lendspark.sources.tables import scan_tables


def test_rate_quantiles_within_rank_error(spark, sf001):
    loan, _ = scan_tables(spark, sf001)
    got = {r.grade: r for r in book.interest_rate_quantiles_by_grade(loan).collect()}
    rates = (book.latest_loans(loan).select("grade", parse_number("int_rate").alias("r"))
             .where(F.col("r").isNotNull()).toPandas())
    assert set(got) == set(rates.grade.fillna("\0").map(lambda g: None if g == "\0" else g))
    for grade, group in rates.groupby(rates.grade.fillna("\0")):
        values = np.sort(group.r.to_numpy())
        n = len(values)
        row = got[None if grade == "\0" else grade]
        assert row.p10 <= row.p50 <= row.p90
        for p, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            positions = np.nonzero(values == v)[0] + 1
            assert len(positions) and np.min(np.abs(positions / n - p)) <= 0.01


def test_distinct_borrowers_within_error(spark, sf001):
    _, customers = scan_tables(spark, sf001)
    got = {r.state: r.approx_customers for r in
           book.approx_distinct_customers_by_state(customers).collect()}
    exact = {r.state: r.n for r in customers.groupBy("state").agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        allowed = 2 if n < 20 else 0.1 * n
        assert abs(got[state] - n) <= allowed


def test_hashed_embedding_is_deterministic_and_unit(spark):
    df = spark.createDataFrame([(1, "Loan loan LOAN"), (2, "loan"), (3, None), (4, "")],
                               "id long, text string")
    rows = {r.id: r.embedding for r in encoder.hashed_term_embedding(df, "id", "text").collect()}
    np.testing.assert_allclose(rows[1], rows[2])
    assert np.linalg.norm(rows[1]) == pytest.approx(1.0)
    assert rows[3] is None and rows[4] is None


def test_model_embedding_runs_a_batch_encoder(spark):
    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "abcd")], "id long, text string")

    def encode(texts):
        return np.array([[len(t), 1.0] for t in texts])

    rows = {r.id: r.embedding for r in encoder.model_embedding(df, "id", "text", encode)
            .collect()}
    assert rows[1] == [2.0, 1.0] and rows[3] == [4.0, 1.0] and rows[2] is None
