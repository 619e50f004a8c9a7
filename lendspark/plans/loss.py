"""How much the current loan book could lose when defaults come together.

Defaults follow a one-factor model: all loans share one normal number, the state
of the economy, and each has its own.  Given that state, loans default
independently.  Loans with about the same balance and default rate are therefore
counted in one cell, and a scenario draws a single binomial number per cell.  The
cells are bounded by the grid, not by the loan book.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.parsing import parse_number
from lendspark.plans.book import charge_off_rate_by_sub_grade, latest_loans

SCENARIOS = 20_000
_SCENARIOS_PER_TASK = 500
_CELL_WIDTH = 0.05
"""Balances in a cell differ by this share at most; the cell's mean stands for each of them."""


def default_cells(loan: DataFrame) -> DataFrame:
    """Current loans counted by default rate, to four decimals, and size of balance.

    A loan's rate is its sub-grade's charge-off rate, or that of all finished
    loans if its sub-grade has none.  Without any finished loan there are no cells.
    """
    finished = charge_off_rate_by_sub_grade(loan)
    overall = finished.agg(F.try_divide(F.sum("charged_off_count"), F.sum("finished_count"))).first()[0]
    balance = parse_number("out_prncp")
    current = latest_loans(loan, "sub_grade", "loan_status", "out_prncp").where(
        (F.col("loan_status") == "Current") & (balance > 0)).select("sub_grade", balance.alias("balance"))
    rated = current.join(finished.select(F.col("sub_grade").alias("rated"), "charge_off_rate"),
                         F.col("sub_grade").eqNullSafe(F.col("rated")), "left")
    rate = F.round(F.coalesce("charge_off_rate", F.lit(overall).cast("double")), 4).alias("rate")
    # Sums in cents are exact, so the cells don't depend on how the rows are partitioned.
    return rated.groupBy(rate, F.floor(F.log("balance") / math.log1p(_CELL_WIDTH)).alias("size")).agg(
        F.count("*").alias("loans"), F.sum(F.round("balance", 2).cast("decimal(28, 2)")).cast("double").alias("balance")
    ).where(F.col("rate").isNotNull())


def _default_rates(rates: np.ndarray, economy: np.ndarray, correlation: float) -> np.ndarray:
    """Default rates given the state of the economy: a row per state, a column per rate."""
    normal = NormalDist()
    limits = np.array([normal.inv_cdf(r) if 0 < r < 1 else math.inf * (r - 0.5) for r in rates])
    at = (limits - math.sqrt(correlation) * economy[:, None]) / math.sqrt(1 - correlation)
    return 0.5 * np.vectorize(math.erfc, otypes=[float])(-at / math.sqrt(2))


def portfolio_loss_distribution(loan: DataFrame, correlation: float = 0.15, levels: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99),
                                seed: int = 1, scenarios: int = SCENARIOS) -> DataFrame:
    """Total loss that is not exceeded with each probability, and the mean of losses from there on.

    A defaulted loan loses its whole balance.  The economy's states are spread
    evenly over their distribution, with a random place within each step.  Random
    numbers belong to scenarios, so the same seed gives the same result however the
    loans are partitioned.
    """
    spark = loan.sparkSession
    cells = default_cells(loan).orderBy("rate", "size").toPandas()
    rates, of_rate = np.unique(cells["rate"].to_numpy(float), return_inverse=True)
    counts = cells["loans"].to_numpy(np.int64)
    each = cells["balance"].to_numpy(float) / np.maximum(counts, 1)

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in batch["id"]:
                random = np.random.default_rng([seed, start])
                steps = np.arange(start, min(start + _SCENARIOS_PER_TASK, scenarios))
                places = (steps + random.uniform(1e-9, 1 - 1e-9, len(steps))) / scenarios
                economy = np.array([NormalDist().inv_cdf(place) for place in places])
                given = _default_rates(rates, economy, correlation)
                yield pd.DataFrame({"loss": [float(random.binomial(counts, row[of_rate]) @ each) for row in given]})

    starts = spark.range(0, scenarios, _SCENARIOS_PER_TASK)
    losses = np.sort(starts.mapInPandas(simulate, "loss double").toPandas()["loss"].to_numpy())
    reached = [losses[max(math.ceil(level * scenarios) - 1, 0)] for level in levels]
    return spark.createDataFrame([(level, float(loss), float(losses[losses >= loss].mean()))
                                  for level, loss in zip(levels, reached, strict=True)],
                                 "level double, loss double, tail_loss double")
