"""The six portfolio queries and the per-customer aggregates built from them.

Loans relate to customers on the exact, untrimmed ``customer_id``, and every
pair of matching rows counts: a customer id with ``m`` customer rows counts
each of its loans ``m`` times.

Queries that return one row per customer never join the loan table itself.
Loans are first reduced per ``customer_id`` -- counts, sums, maxima and the
top loan in a single grouped aggregate, combined map-side so the borrower
holding a large share of all loans is reduced in parallel -- and only those
per-customer rows meet the customer table.  The pairing rule then becomes
arithmetic: counts and sums are multiplied by ``m``, means and extremes are
unchanged, and the customer attributes come from the customer's latest row
(the tie rule prefers the later customer version).

Queries that return one row per loan leave it to adaptive execution to split
the partitions of heavy borrowers across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.parsing import (ACTIVE_STATUSES, parse_integer, parse_number,
                                         tenure_years)
from lendspark.operators.ranking import Order, ntile_positions, top_row_per_group
from lendspark.schemas import CUSTOMER_ATTRIBUTES, LOAN_COLUMN_NAMES

NUMERIC_COLUMNS = ["loan_amnt", "int_rate", "annual_inc", "dti", "revol_util", "out_prncp"]
CUSTOMER_COLUMNS = CUSTOMER_ATTRIBUTES + ["updated_at"]
VERIFIED = ("Verified", "Source Verified")
PRIME_GRADES = ("A", "B", "C", "D")
COPIES = "__copies"


def num(name: str) -> str:
    """Name of the parsed double beside a stored numeric text column."""
    return f"n_{name}"


def with_numbers(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add ``n_<col>`` parsed doubles for the numeric text columns."""
    return df.withColumns({num(c): parse_number(c) for c in (names or NUMERIC_COLUMNS)})


def join_loan_customer(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join on equal, untrimmed ``customer_id``; every matching pair counts.

    Loans with a null or unknown customer drop out.  Adaptive execution splits
    the loans of a borrower who holds a large share of them across tasks.
    """
    return loan.join(customers, "customer_id")


def _joined(loan: DataFrame, customers: DataFrame, joined: DataFrame | None) -> DataFrame:
    """The loan-customer join, or the caller's already materialised one."""
    return joined if joined is not None else join_loan_customer(loan, customers)


# --- per-customer aggregation before the join ----------------------------------------------

@dataclass(frozen=True)
class Measure:
    """One per-customer figure over joined rows: ``count``, ``sum``, ``avg``, ``max`` or ``min``."""
    name: str
    kind: str
    column: str | None = None

    def partial(self) -> Column:
        """The aggregate over the loans of one customer id."""
        if self.kind == "count":
            return F.count(F.lit(1)).alias(self.name)
        fn = {"sum": F.sum, "avg": F.avg, "max": F.max, "min": F.min}[self.kind]
        return fn(F.col(self.column)).alias(self.name)

    def over_pairs(self) -> Column:
        """The figure over loan-customer pairs, given ``__copies`` customer rows per id."""
        c = F.col(self.name)
        if self.kind in ("count", "sum"):
            return (c * F.col(COPIES)).alias(self.name)
        return c.alias(self.name)


def customer_versions(customers: DataFrame) -> DataFrame:
    """Per customer id: its number of rows and the attributes of its latest row."""
    return top_row_per_group(customers, ["customer_id"], [Order("updated_at", descending=True)],
                             payload=CUSTOMER_COLUMNS,
                             aggregates=[F.count(F.lit(1)).alias(COPIES)])


def _loan_order(metric: str) -> list[Order]:
    """Largest ``metric`` first (nulls last); ties to the smaller loan_id, then the later load.
    The later customer version, the last tie-break, is the latest customer row."""
    return [Order(metric, descending=True), Order("loan_id"), Order("loaded_at", descending=True)]


def per_customer(loans: DataFrame, customers: DataFrame, measures: list[Measure],
                 top_by: str | None = None, payload: list[str] | None = None) -> DataFrame:
    """Per-customer figures over all loan-customer pairs, without joining the loan rows.

    ``loans`` is reduced per customer id (with the top loan by ``top_by`` when
    given, carrying ``payload``), then joined to ``customer_versions``: one row
    per id on both sides.  Returns ``customer_id``, the payload, the customer
    columns and the measures.
    """
    keyed = loans.where(F.col("customer_id").isNotNull())
    partials = [m.partial() for m in measures]
    if top_by is not None:
        reduced = top_row_per_group(keyed, ["customer_id"], _loan_order(top_by),
                                    payload=[c for c in payload if c != "customer_id"],
                                    aggregates=partials)
    else:
        reduced = keyed.groupBy("customer_id").agg(*partials)
    joined = reduced.join(customer_versions(customers), "customer_id", "inner")
    names = {m.name for m in measures}
    kept = [c for c in joined.columns if c not in names and c != COPIES]
    return joined.select(*kept, *[m.over_pairs() for m in measures])


# --- queries -------------------------------------------------------------------------------

def eligible_loans(loans: DataFrame, income_floor: float = 50000.0, dti_cap: float = 30.0,
                   utilization_cap: float = 90.0, grades: tuple = PRIME_GRADES) -> DataFrame:
    """Current, verified loans of prime grades within income, DTI and utilisation limits."""
    return (with_numbers(loans)
            .where(F.col("loan_status") == "Current")
            .where(F.col("verification_status").isin(*VERIFIED))
            .where(F.col(num("annual_inc")) > income_floor)
            .where(F.col(num("dti")) < dti_cap)
            .where(F.col("grade").isin(*grades))
            .where(F.col(num("revol_util")) < utilization_cap))


def portfolio_top_loans(loan: DataFrame, customers: DataFrame, **limits) -> DataFrame:
    """Per customer: the largest eligible loan with count, sum and mean rate of the eligible loans.

    Unsorted; ``retail_lending_portfolio`` adds the report order.
    """
    rows = per_customer(
        eligible_loans(loan, **limits), customers,
        [Measure("total_loans", "count"), Measure("total_amount", "sum", num("loan_amnt")),
         Measure("avg_interest", "avg", num("int_rate"))],
        top_by=num("loan_amnt"),
        payload=["grade", "sub_grade", num("loan_amnt"), num("annual_inc"), num("dti"),
                 num("revol_util"), num("out_prncp"), "issue_d"])
    return rows.select(
        "customer_id", "customer_name", "city", "state", "occupation", "employer",
        "customer_segment", "grade", "sub_grade",
        *[F.col(num(c)).alias(c) for c in ("loan_amnt", "annual_inc", "dti", "revol_util",
                                           "out_prncp")],
        "total_loans", "total_amount", "avg_interest", "issue_d")


def retail_lending_portfolio(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Portfolio query: each eligible customer's largest loan and totals, in report order."""
    return (portfolio_top_loans(loan, customers).drop("customer_id")
            .orderBy(F.desc("total_amount"), F.desc("avg_interest"), F.desc("annual_inc"),
                     F.asc("customer_name")))


def current_loans(loans: DataFrame) -> DataFrame:
    """Current loans with parsed numbers."""
    return with_numbers(loans).where(F.col("loan_status") == "Current")


DASHBOARD_MEASURES = [
    Measure("total_loans", "count"), Measure("total_amount", "sum", num("loan_amnt")),
    Measure("avg_interest", "avg", num("int_rate")), Measure("max_dti", "max", num("dti")),
    Measure("max_revol_util", "max", num("revol_util")),
    Measure("total_outstanding", "sum", num("out_prncp")),
]
DASHBOARD_TOTALS = [m.name for m in DASHBOARD_MEASURES]


def dashboard_rows(loan: DataFrame, customers: DataFrame, joined: DataFrame | None = None) -> DataFrame:
    """Each current joined loan with its customer's current-loan totals and maxima (unsorted).

    Totals come from loans reduced per customer id; the loan rows then meet
    the customer rows and those totals in one join.
    """
    totals = per_customer(current_loans(loan), customers, DASHBOARD_MEASURES).select(
        "customer_id", *DASHBOARD_TOTALS)
    if joined is not None:
        rows = joined.where(F.col("loan_status") == "Current").select(
            "customer_id", "loan_id", "loaded_at", "customer_name", "emp_length")
        side = totals
    else:
        rows = loan.where(F.col("loan_status") == "Current").select(
            "customer_id", "loan_id", "loaded_at", "emp_length")
        side = customers.select("customer_id", "customer_name").join(totals, "customer_id")
    return rows.join(side, "customer_id").select("customer_id", "customer_name", *DASHBOARD_TOTALS, "emp_length")


def customer_risk_dashboard(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Dashboard query: per current loan, customer totals repeated; by total amount."""
    return dashboard_rows(loan, customers).orderBy(F.desc("total_amount"))


def _all_columns(joined: DataFrame) -> DataFrame:
    return joined.select(*LOAN_COLUMN_NAMES, *CUSTOMER_COLUMNS)


def delinquency_alerts(loan: DataFrame, customers: DataFrame,
                       joined: DataFrame | None = None) -> DataFrame:
    """Every joined loan, any status, with delinquencies in two years or a recorded last one.

    ``delinq_2yrs`` counts only when it is an integer; an empty
    ``mths_since_last_delinq`` is not null and keeps the row.
    """
    rows = _joined(loan, customers, joined)
    kept = rows.where((parse_integer("delinq_2yrs") > 0)
                      | F.col("mths_since_last_delinq").isNotNull())
    return kept if joined is not None else _all_columns(kept)


def employer_concentration(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Every joined loan, any status, whose borrower has a non-null (possibly blank) employer."""
    joined = join_loan_customer(loan, customers)
    return _all_columns(joined.where(F.col("employer").isNotNull()))


def watchlist_rows(loan: DataFrame, customers: DataFrame, dti_limit: float = 25.0,
                   utilization_limit: float = 75.0, columns: list[str] = LOAN_COLUMN_NAMES
                   ) -> DataFrame:
    """Leveraged customers' largest-outstanding current loan with current-loan aggregates.

    ``columns`` are the loan columns carried from the top loan.
    """
    top = per_customer(
        current_loans(loan), customers,
        [Measure("max_dti", "max", num("dti")),
         Measure("max_revol_util", "max", num("revol_util")),
         Measure("total_outstanding", "sum", num("out_prncp")),
         Measure("loan_count", "count")],
        top_by=num("out_prncp"), payload=columns)
    flagged = top.where((F.col("max_dti") > dti_limit)
                        | (F.col("max_revol_util") > utilization_limit))
    return flagged.select(*columns, *CUSTOMER_ATTRIBUTES, "max_dti",
                          "max_revol_util", "total_outstanding", "loan_count",
                          F.lit(1).cast("long").alias("rn"))


def high_risk_watchlist(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Watchlist query, ordered by total outstanding principal."""
    return watchlist_rows(loan, customers).orderBy(F.desc("total_outstanding"))


STRESS_MEASURES = [
    Measure("total_outstanding", "sum", num("out_prncp")),
    Measure("total_originated", "sum", num("loan_amnt")),
    Measure("avg_int_rate", "avg", num("int_rate")),
    Measure("loan_count", "count"),
    Measure("max_delinq", "max", "n_delinq_2yrs"),
    Measure("max_dti", "max", num("dti")),
    Measure("max_revol_util", "max", num("revol_util")),
    Measure("min_mths_since_last_delinq", "min", "mths_since_last_delinq"),
]


def stress_rows(loan: DataFrame, customers: DataFrame, dti_limit: float = 20.0,
                utilization_limit: float = 60.0, tiles: int = 5,
                columns: list[str] = LOAN_COLUMN_NAMES) -> DataFrame:
    """Leveraged active customers' largest-outstanding loan with exposure and quintile.

    The quintile is taken over loan rows, not customers: the kept customers'
    active loan-customer pairs are ordered by (total_outstanding desc,
    customer_id, then the customer's own loan order) and cut into ``tiles``
    tiles; each customer gets the tile of its first pair, the one kept.  So a
    customer stands for ``loan_count`` consecutive positions.
    """
    active = with_numbers(loan, NUMERIC_COLUMNS + ["delinq_2yrs"]).where(
        F.col("loan_status").isin(*ACTIVE_STATUSES))
    top = per_customer(active, customers, STRESS_MEASURES, top_by=num("out_prncp"),
                       payload=columns)
    flagged = top.where((F.col("max_dti") > dti_limit)
                        | (F.col("max_revol_util") > utilization_limit))
    tiled = ntile_positions(
        flagged, tiles, [F.col("total_outstanding").desc_nulls_last(),
                         F.col("customer_id").asc_nulls_last()],
        weight="loan_count", tile_name="exposure_quintile")
    stressed = F.col("total_outstanding") * (F.lit(1.0) + F.col("max_dti") / F.lit(100.0))
    return tiled.select(*columns, *CUSTOMER_ATTRIBUTES, "total_outstanding",
                        "total_originated", "avg_int_rate", "loan_count", "max_delinq",
                        "max_dti", "max_revol_util", "min_mths_since_last_delinq",
                        stressed.alias("stressed_exposure"), F.lit(1).cast("long").alias("rn"),
                        "exposure_quintile")


def portfolio_stress_test(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Stress query, ordered by stressed exposure."""
    return stress_rows(loan, customers).orderBy(F.desc("stressed_exposure"))


# --- grouped forms -------------------------------------------------------------------------

def customer_profile(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer over all joined loans: counts, sums, mean rate, maxima and history."""
    loans = with_numbers(loan, NUMERIC_COLUMNS + ["delinq_2yrs"])
    rows = per_customer(loans, customers, [
        Measure("loan_count", "count"), Measure("total_amount", "sum", num("loan_amnt")),
        Measure("total_outstanding", "sum", num("out_prncp")),
        Measure("avg_int_rate", "avg", num("int_rate")), Measure("max_dti", "max", num("dti")),
        Measure("max_revol_util", "max", num("revol_util")),
        Measure("max_delinq", "max", num("delinq_2yrs")),
        Measure("min_mths_since_last_delinq", "min", "mths_since_last_delinq")])
    return rows.select("customer_id", "loan_count", "total_amount", "total_outstanding",
                       "avg_int_rate", "max_dti", "max_revol_util", "max_delinq",
                       "min_mths_since_last_delinq")


def risk_weighted_exposure(amount: Column, tenure: Column) -> Column:
    """``amount * (1.05 - tenure * 0.01)``, not clamped; null when either is null."""
    return amount * (F.lit(1.05) - tenure * F.lit(0.01))


def employer_exposure_rows(loan: DataFrame, customers: DataFrame,
                           joined: DataFrame | None = None) -> DataFrame:
    """Per joined loan of a borrower with a non-null employer: amount and tenure-weighted
    exposure."""
    rows = _joined(loan, customers, joined).where(F.col("employer").isNotNull())
    amount = parse_number("loan_amnt")
    return rows.select("employer", amount.alias("loan_amnt"),
                       risk_weighted_exposure(amount, tenure_years("emp_length"))
                       .alias("risk_weighted_exposure"))


def employer_totals(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Loans, total amount and tenure-weighted exposure per employer exactly as stored.

    Loans are summed per customer id first; each customer row with a non-null
    employer then adds its id's figures to its employer.
    """
    amount = parse_number("loan_amnt")
    per_id = (loan.where(F.col("customer_id").isNotNull())
              .select("customer_id", amount.alias("a"),
                      risk_weighted_exposure(amount, tenure_years("emp_length")).alias("r"))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("a").alias("a"),
                                          F.sum("r").alias("r")))
    rows = customers.where(F.col("employer").isNotNull()).select("customer_id", "employer")
    return rows.join(per_id, "customer_id").groupBy("employer").agg(
        F.sum("n").alias("loan_count"),
        F.sum("a").alias("total_loan_amnt"),
        F.sum("r").alias("total_risk_weighted_exposure"))


def avg_exposure_per_loan(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean outstanding principal per current loan of each watchlisted customer."""
    rows = watchlist_rows(loan, customers, columns=["loan_id", "customer_id"])
    return rows.select("customer_id", "total_outstanding", "loan_count",
                       F.try_divide(F.col("total_outstanding"), F.col("loan_count"))
                       .alias("avg_exposure_per_loan"))


def customer_exposure_quintiles(loan: DataFrame, customers: DataFrame,
                                tiles: int = 5) -> DataFrame:
    """Customers with active loans cut into ``tiles`` tiers by total outstanding principal."""
    active = with_numbers(loan, ["out_prncp"]).where(F.col("loan_status").isin(*ACTIVE_STATUSES))
    per_id = per_customer(active, customers, [
        Measure("loan_count", "count"), Measure("total_outstanding", "sum", num("out_prncp"))])
    tiled = ntile_positions(per_id.select("customer_id", "loan_count", "total_outstanding"),
                            tiles, [F.col("total_outstanding").desc_nulls_last(),
                                    F.col("customer_id").asc_nulls_last()],
                            tile_name="exposure_quintile")
    return tiled.select("customer_id", "loan_count", "total_outstanding", "exposure_quintile")


# --- report rows ---------------------------------------------------------------------------

def severe_delinquency(delinq: Column, term: Column, count_limit: int = 2,
                       term_limit: int = 36) -> Column:
    """More than ``count_limit`` delinquencies on a term longer than ``term_limit`` months."""
    return (delinq > count_limit) & (term > term_limit)


def stressed_loss(stressed_exposure: Column, term: Column, tenure: Column) -> Column:
    """Stressed exposure over the term in years, divided by tenure (at least one year).

    Null when any input is null.
    """
    years = term / F.lit(12.0)
    return F.when(tenure.isNotNull(),
                  stressed_exposure * years / F.greatest(tenure, F.lit(1.0)))
