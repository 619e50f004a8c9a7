"""The distributed building blocks against plain single-step equivalents."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendspark.operators import dedup
from lendspark.operators.dedup import latest_rows
from lendspark.operators.ranking import Order, ntile_positions, top_k, top_row_per_group
from lendspark.operators.sampling import first_by_hash
from lendspark.plans import portfolio as P
from lendspark.sources.tables import scan_tables


def _sorted(rows):
    return sorted((tuple(r) for r in rows),
                  key=lambda t: tuple((v is None, "" if v is None else str(v)) for v in t))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(-3, 3)),
                          st.integers(0, 50)), min_size=1, max_size=40, unique_by=lambda t: t[2]))
def test_top_row_per_group_equals_row_number(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int, id long")
    top = top_row_per_group(df, ["g"], [Order("v", descending=True), Order("id")], ["v", "id"],
                            [F.count(F.lit(1)).alias("n")])
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    expected = (df.withColumn("rn", F.row_number().over(w))
                  .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g")))
                  .where("rn = 1").select("g", "v", "id", "n"))
    assert _sorted(top.collect()) == _sorted(expected.collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(1, 6), min_size=1, max_size=30), st.integers(1, 7),
       st.integers(1, 4))
def test_weighted_ntile_equals_ntile_over_expanded_rows(spark, weights, tiles, ranges):
    random.seed(len(weights))
    rows = [(i, random.choice([None, 1.0, 2.0, 3.0]), w) for i, w in enumerate(weights)]
    df = spark.createDataFrame(rows, "id long, x double, w long")
    order = [F.col("x").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.tile for r in ntile_positions(df, tiles, order, weight="w",
                                                 ranges=ranges).collect()}
    expanded = df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))))
    w = Window.orderBy(*order, F.col("copy"))
    first = (expanded.withColumn("t", F.ntile(tiles).over(w)).where("copy = 1")
             .select("id", "t").collect())
    assert got == {r.id: r.t for r in first}


def test_top_k_ranks(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(50)], "id long, x double")
    got = top_k(df, 4, [F.col("x").desc(), F.col("id").asc()]).collect()
    assert [(r.rank, r.id) for r in got] == [(1, 4), (2, 9), (3, 14), (4, 19)]


def test_latest_rows_of_some_columns_keep_every_distinct_row(spark):
    rows = [(1, 5, "a", None), (1, 5, None, "a"), (1, 5, None, "a"), (1, 4, "b", "b"), (2, 1, "c", "d")]
    df = spark.createDataFrame(rows, "k long, t long, x string, y string")
    whole = _sorted(latest_rows(df, "k", "t").select("k").collect())
    assert _sorted(latest_rows(df, "k", "t", ["k"]).collect()) == whole
    assert len(whole) == 3


def test_latest_rows_is_idempotent_and_keeps_ties(spark):
    rows = [(1, 10, "a"), (1, 10, "a"), (1, 10, "b"), (1, 5, "c"), (2, 7, None), (2, 7, None)]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    once = latest_rows(df, "k", "t")
    assert _sorted(once.collect()) == _sorted([(1, 10, "a"), (1, 10, "b"), (2, 7, None)])
    assert _sorted(latest_rows(once, "k", "t").collect()) == _sorted(once.collect())


def test_map_and_filter_rows_with_python_logic(spark):
    from lendspark.operators.row_functions import filter_rows, map_rows
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "ccc")], "id long, s string")
    mapped = map_rows(df, lambda r: {"id": r["id"], "n": len(r["s"] or "")},
                      "id long, n long")
    assert sorted(tuple(r) for r in mapped.collect()) == [(1, 1), (2, 0), (3, 3)]
    kept = filter_rows(df, lambda r: r["s"] is not None and r["id"] > 1)
    assert [r.id for r in kept.collect()] == [3]


def test_map_and_filter_whole_batches(spark):
    from lendspark.operators.row_functions import filter_batches, map_batches
    df = spark.range(10).withColumn("s", F.when(F.col("id") % 2 == 0, F.lit("even")))
    kept = filter_batches(df, lambda batch: batch["s"].notna() & (batch["id"] > 3))
    assert sorted(r.id for r in kept.collect()) == [4, 6, 8]
    doubled = map_batches(df, lambda batch: batch[["id"]][batch["id"] > 7] * 2, "id long")
    assert sorted(r.id for r in doubled.collect()) == [16, 18]
    assert filter_batches(df.limit(0), lambda batch: batch["id"] > 0).count() == 0


def test_results_do_not_depend_on_partitioning_or_order(spark, sf0001):
    from lendspark.plans import reports
    loan, customers = scan_tables(spark, sf0001)
    shuffled_loan = loan.repartition(7, "loan_amnt").orderBy(F.desc("loaded_at"))
    shuffled_customers = customers.repartition(3).orderBy("city")
    from oracle import assert_same_rows
    # Double sums may differ in the last bits with the order rows are added in.
    for build in (reports.rm_report, reports.stress_report, reports.watchlist_report):
        assert_same_rows(build(shuffled_loan, shuffled_customers),
                         build(loan, customers).toPandas())


def test_cleaning_twice_equals_cleaning_once(spark):
    from lendspark.functions.parsing import parse_number, strip_text
    df = spark.createDataFrame([(" \\tAna\\u00a0 ", " 12.50 "), ("   ", "1e3"), (None, "x")],
                               "name string, amount string")
    once = df.select(strip_text("name").alias("name"),
                     parse_number("amount").cast("string").alias("amount"))
    twice = once.select(strip_text("name").alias("name"),
                        parse_number("amount").cast("string").alias("amount"))
    assert _sorted(once.collect()) == _sorted(twice.collect())


def test_tiles_equal_plain_ntile_on_many_rows_with_more_columns(spark):
    rows = spark.range(400_000).select(
        "id", (F.xxhash64("id") % 50_000).alias("amount"), F.sha1(F.col("id").cast("string")).alias("note"))
    order = [F.desc("amount"), F.col("id")]
    tiled = ntile_positions(rows, 5, order)
    plain = rows.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("expected"))
    assert tiled.join(plain, "id").where("tile != expected").count() == 0


def test_hashed_sample_is_the_same_for_any_partitioning(spark):
    rows = spark.range(5000).selectExpr("id", "id % 3 = 0 AS third").union(spark.range(900).selectExpr("7L", "false"))
    samples = [{r.id for r in first_by_hash(rows.repartition(n), 40, F.col("third"))} for n in (1, 7)]
    assert samples[0] == samples[1] and len(samples[0]) == 40 and all(i % 3 == 0 for i in samples[0])
    assert len(first_by_hash(rows, 10_000)) == 5000
    assert first_by_hash(rows.limit(0), 5) == []


def test_loans_on_one_row_are_not_compared_with_others(spark):
    rows = [(i, 1, "only") for i in range(200)] + [(7, 2, "later"), (7, 2, "later"), (7, 2, None), (None, 3, "no id"),
                                                   (500, None, "no time")]
    df = spark.createDataFrame(rows, "id long, at int, what string")
    latest = df.groupBy("id").count().where("count > 1")
    marks = latest.select(dedup._word("id").alias("__word"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), dedup._bit("id")).alias("__bits"))
    alone, shared = dedup._split_by_marks(df, "id", marks)
    assert {r.id for r in shared.collect()} == {7}
    assert alone.count() == len(rows) - 4
    expected = sorted([(i, 1, "only") for i in range(200) if i != 7] + [(7, 2, "later"), (7, 2, None)], key=str)
    assert sorted(map(tuple, dedup.latest_rows(df, "id", "at").collect()), key=str) == expected
    assert sorted(r.what or "" for r in dedup.latest_rows(df, "id", "at", ["what"]).collect()) == sorted(
        r[2] or "" for r in expected)
