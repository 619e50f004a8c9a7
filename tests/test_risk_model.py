"""The default-risk model on held-out loans, and the projected loss ratio."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lendspark import jobs
from lendspark.functions.parsing import FINISHED_STATUSES
from lendspark.plans import book, reports, risk_model
from lendspark.sources.tables import scan_tables


def test_model_beats_chance_on_held_out_loans(spark, sf001):
    loan, _ = scan_tables(spark, sf001)
    features = risk_model.loan_features(book.latest_loans(loan)).where(
        F.col("loan_status").isin(*FINISHED_STATUSES))
    train, test = features.randomSplit([0.75, 0.25], seed=11)
    model = risk_model.fit_default_model(train)
    scored = model.transform(test.withColumn(
        "label", (F.col("loan_status") == "Charged Off").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction",
                                        labelCol="label").evaluate(scored)
    assert auc > 0.6


def test_scores_cover_every_current_loan(spark, sf001):
    loan, customers = scan_tables(spark, sf001)
    scores = risk_model.default_risk_scores(loan, customers)
    current = book.latest_loans(loan).where(F.col("loan_status") == "Current")
    assert scores.count() == current.count()
    low, high = scores.agg(F.min("default_probability"), F.max("default_probability")).first()
    assert 0.0 <= low <= high <= 1.0


def test_projected_loss_ratio_is_rate_times_uplift(spark, sf001):
    loan, customers = scan_tables(spark, sf001)
    got = {r.customer_id: r.projected_loss_ratio for r in
           risk_model.projected_loss_ratio(loan, customers).collect()}
    rates = {r.sub_grade: r.charge_off_rate for r in
             book.charge_off_rate_by_sub_grade(loan).collect()}
    rows = reports.stress_candidates(loan, customers).collect()
    assert set(got) == {r.customer_id for r in rows}
    for r in rows:
        rate = rates.get(r.sub_grade)
        if rate is None or r.total_outstanding in (None, 0):
            assert got[r.customer_id] is None
        else:
            expected = rate * r.stressed_exposure / r.total_outstanding
            assert got[r.customer_id] == pytest.approx(expected)


def test_model_fits_in_a_session_that_split_source_files(spark, sf0001):
    assert jobs.extract_functions(spark, sf0001).count()
    assert jobs.default_risk_model(spark, sf0001).count()
