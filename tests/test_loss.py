"""The simulated loss distribution against the model's closed form."""

from __future__ import annotations

from math import sqrt
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from lendspark.plans.loss import default_cells, portfolio_loss_distribution
from lendspark.schemas import LOAN_SCHEMA
from lendspark.sources.tables import read_table


@pytest.fixture(scope="module")
def even_book(spark):
    """Made-up loans: 40,000 current ones of 1,000 each, in a sub-grade where a tenth of the finished ones failed."""
    made = {"loan_id": F.col("id"), "sub_grade": F.lit("B1"), "out_prncp": F.lit("1000"), "loaded_at": F.timestamp_seconds("id"),
            "loan_status": F.when(F.col("id") >= 2000, "Current").when(F.col("id") < 200, "Charged Off").otherwise("Fully Paid")}
    return spark.range(42_000).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LOAN_SCHEMA])


def test_losses_of_an_even_book_follow_the_closed_form(even_book):
    normal = NormalDist()
    for row in portfolio_loss_distribution(even_book).collect():
        rate = normal.cdf((normal.inv_cdf(0.1) + sqrt(0.15) * normal.inv_cdf(row.level)) / sqrt(0.85))
        assert row.loss == pytest.approx(40_000_000 * rate, rel=0.02) and row.tail_loss > row.loss
    mean = portfolio_loss_distribution(even_book, levels=(0.0,)).first().tail_loss
    assert mean == pytest.approx(4_000_000, rel=0.01)


def test_losses_depend_on_the_seed_but_not_on_partitions(spark, sf0001):
    loan = read_table(spark, sf0001, "loan")
    first, again, other = (portfolio_loss_distribution(rows, seed=seed, scenarios=2000).collect()
                           for rows, seed in ((loan, 1), (loan.repartition(7), 1), (loan, 2)))
    assert first == again != other
    total = default_cells(loan).agg(F.sum("balance")).first()[0]
    assert all(0 <= r.loss <= r.tail_loss <= total for r in first)
    assert [r.loss for r in portfolio_loss_distribution(loan.limit(0), scenarios=1000).collect()] == [0, 0, 0, 0]
