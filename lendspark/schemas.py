"""Declared schemas of the input tables and of the seven report outputs."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOAN_COLUMNS: list[tuple[str, T.DataType]] = [
    ("loan_id", _L), ("customer_id", _S), ("loan_amnt", _S), ("funded_amnt", _S),
    ("term", _S), ("int_rate", _S), ("installment", _D), ("grade", _S), ("sub_grade", _S),
    ("emp_length", _S), ("home_ownership", _S), ("annual_inc", _S),
    ("verification_status", _S), ("issue_d", T.DateType()), ("loan_status", _S),
    ("purpose", _S), ("title", _S), ("zip_code", _S), ("addr_state", _S), ("dti", _S),
    ("delinq_2yrs", _S), ("mths_since_last_delinq", _S), ("revol_util", _S),
    ("out_prncp", _S), ("total_pymnt", _D), ("last_pymnt_d", T.DateType()), ("desc", _S),
    ("loaded_at", T.TimestampType()),
]
LOAN_SCHEMA = _struct(LOAN_COLUMNS)
LOAN_COLUMN_NAMES = [n for n, _ in LOAN_COLUMNS]
NUMERIC_TEXT_COLUMNS = ["loan_amnt", "int_rate", "annual_inc", "dti", "revol_util", "out_prncp"]

CUSTOMER_ATTRIBUTES = ["customer_name", "city", "state", "customer_segment", "occupation",
                       "employer"]
CUSTOMERS_SCHEMA = _struct([("customer_id", _S)] + [(c, _S) for c in CUSTOMER_ATTRIBUTES]
                           + [("updated_at", T.TimestampType())])

SOURCE_FILES_SCHEMA = _struct([("file", _S), ("text", _S)])
QUERY_TEXTS_SCHEMA = _struct([("name", _S), ("text", _S)])
TEXT_VECTORS_SCHEMA = _struct([("vec_id", _L), ("corpus", _S), ("name", _S),
                               ("embedding", T.ArrayType(_D))])
RECOVERIES_SCHEMA = _struct([("recovery_id", _L), ("loan_id", _L), ("recovered_on", T.DateType()),
                             ("amount", _S), ("agency", _S)])

INPUT_SCHEMAS = {
    "loan": LOAN_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "source_files": SOURCE_FILES_SCHEMA,
    "query_texts": QUERY_TEXTS_SCHEMA,
    "text_vectors": TEXT_VECTORS_SCHEMA,
    "recoveries": RECOVERIES_SCHEMA,
}

# Output shapes of the seven reports, in the column order of their row format.
RM_REPORT = _struct([
    ("customer_name", _S), ("city", _S), ("state", _S), ("occupation", _S), ("employer", _S),
    ("customer_segment", _S), ("grade", _S), ("loan_amnt", _D), ("annual_inc", _D),
    ("total_loans", _L), ("total_amount", _D), ("avg_interest", _D), ("issue_d", _S),
])
RISK_FLAG = _struct([
    ("customer_name", _S), ("grade", _S), ("sub_grade", _S), ("dti", _D), ("revol_util", _D),
    ("out_prncp", _D), ("avg_interest", _D),
])
DASHBOARD = _struct([
    ("customer_id", _S), ("customer_name", _S), ("total_loans", _L), ("total_amount", _D),
    ("avg_interest", _D), ("effective_rate", _D), ("max_dti", _D), ("max_revol_util", _D),
    ("total_outstanding", _D),
])
DELINQUENCY = _struct([
    ("customer_id", _S), ("customer_name", _S), ("delinq_2yrs", _L),
    ("mths_since_last_delinq", _S), ("loan_status", _S), ("severe", _B), ("charged_off", _B),
])
EMPLOYER = _struct([("employer", _S), ("loan_amnt", _D), ("risk_weighted_exposure", _D)])
WATCHLIST = _struct([
    ("customer_id", _S), ("customer_name", _S), ("grade", _S), ("sub_grade", _S),
    ("max_dti", _D), ("max_revol_util", _D), ("total_outstanding", _D), ("net_exposure", _D),
    ("loan_count", _L),
])
STRESS_TEST = _struct([
    ("customer_id", _S), ("customer_name", _S), ("grade", _S), ("exposure_quintile", _L),
    ("loan_count", _L), ("total_outstanding", _D), ("stressed_exposure", _D),
    ("stressed_loss", _D), ("projected_loss_ratio", _D),
])

REPORT_SCHEMAS = {
    "RM_REPORT": RM_REPORT,
    "RISK_FLAG": RISK_FLAG,
    "DASHBOARD": DASHBOARD,
    "DELINQUENCY": DELINQUENCY,
    "EMPLOYER": EMPLOYER,
    "WATCHLIST": WATCHLIST,
    "STRESS_TEST": STRESS_TEST,
}
