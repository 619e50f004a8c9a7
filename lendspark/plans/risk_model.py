"""Charge-off risk: a default-probability model and the projected loss ratio.

The model is a Spark ML pipeline (median imputation, scaling, logistic
regression) fitted on finished loans in their latest state and applied to
current loans; fitting and scoring are distributed like any other stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.parsing import (CHARGED_OFF, FINISHED_STATUSES, parse_integer,
                                         parse_number, tenure_years, term_months)
from lendspark.plans import book
from lendspark.plans.reports import STRESS_COLUMNS, stress_candidates
from lendspark.session import new_scratch_path

FEATURES = ["loan_amnt", "int_rate", "annual_inc", "dti", "revol_util", "term_months",
            "tenure_years", "delinq_2yrs", "grade_rank"]
FEATURE_SOURCES = ["loan_id", "customer_id", "loan_status", "loan_amnt", "int_rate", "annual_inc", "dti", "revol_util",
                   "term", "emp_length", "delinq_2yrs", "grade"]


def loan_features(loans: DataFrame) -> DataFrame:
    """Numeric model inputs of each loan row; unparsable values are null."""
    grade_rank = F.when(F.col("grade").isin(*"ABCDEFG"),
                        F.instr(F.lit("ABCDEFG"), F.col("grade")).cast("double"))
    return loans.select(
        "loan_id", "customer_id", "loan_status",
        *[parse_number(c).alias(c) for c in ("loan_amnt", "int_rate", "annual_inc", "dti",
                                             "revol_util")],
        term_months("term").cast("double").alias("term_months"),
        tenure_years("emp_length").alias("tenure_years"),
        parse_integer("delinq_2yrs").cast("double").alias("delinq_2yrs"),
        grade_rank.alias("grade_rank"))


def fit_default_model(finished: DataFrame, reg_param: float = 0.01):
    """Fit the pipeline on finished loans; the label is 1 for a charge-off."""
    labelled = finished.withColumn("label", (F.col("loan_status") == CHARGED_OFF)
                                   .cast("double"))
    imputed = [f"{c}_i" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=50),
    ])
    return pipeline.fit(labelled)


def default_risk_scores(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Default probability of every current loan (latest state), from finished loans' history.

    ``customers`` is not needed by the features and is accepted for a uniform
    signature.
    """
    spark, path = loan.sparkSession, new_scratch_path(loan.sparkSession, "loan_features")
    # Written once, since fitting reads the features several times.
    features = loan_features(book.latest_loans(loan, *FEATURE_SOURCES))
    features.write.parquet(path)
    features = spark.read.schema(features.schema).parquet(path)
    finished = features.where(F.col("loan_status").isin(*FINISHED_STATUSES))
    model = fit_default_model(finished)
    current = features.where(F.col("loan_status") == "Current")
    scored = model.transform(current)
    return scored.select("loan_id", "customer_id",
                         vector_to_array("probability")[1].alias("default_probability"))


def projected_loss_ratio(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Stress-test rows with ``projected_loss_ratio`` filled in.

    The ratio is the historical charge-off rate of the kept loan's sub-grade
    (over finished loans in their latest state) times the stress uplift
    ``stressed_exposure / total_outstanding``: expected loss as a share of
    today's exposure under stress.  Null when either part is unknown.
    """
    rates = book.charge_off_rate_by_sub_grade(loan).select("sub_grade", "charge_off_rate")
    rows = stress_candidates(loan, customers).join(rates, "sub_grade", "left")
    uplift = F.try_divide(F.col("stressed_exposure"), F.col("total_outstanding"))
    return rows.select(*STRESS_COLUMNS,
                       (F.col("charge_off_rate") * uplift).alias("projected_loss_ratio"))
