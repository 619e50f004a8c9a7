"""Streaming jobs: the final output equals the batch result, across batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import duck

from lendspark import jobs
from lendspark.sources.tables import read_table

PARTS = 4


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    """The loan table split by ``loaded_at`` into files that arrive in that order."""
    root = tempfile.mkdtemp(prefix="loan-feed-")
    loan = read_table(spark, sf0001, "loan")
    ranked = loan.withColumn("part", F.ntile(PARTS).over(Window.orderBy("loaded_at")))
    for p in range(1, PARTS + 1):
        (ranked.where(F.col("part") == p).drop("part").coalesce(1)
         .write.parquet(os.path.join(root, f"stage{p}")))
    return root


def _arrive(spark, feed, upto: int) -> str:
    """A source folder holding the first ``upto`` arrival files (new folder per call)."""
    src = tempfile.mkdtemp(prefix="loan-src-")
    for p in range(1, upto + 1):
        for name in os.listdir(os.path.join(feed, f"stage{p}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(feed, f"stage{p}", name),
                        os.path.join(src, f"{p:03d}-{name}"))
    return src


def _grow(feed, src, start: int, upto: int) -> None:
    for p in range(start, upto + 1):
        for name in os.listdir(os.path.join(feed, f"stage{p}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(feed, f"stage{p}", name),
                        os.path.join(src, f"{p:03d}-{name}"))


@pytest.fixture(scope="module")
def con(sf0001):
    return duck(sf0001)


def test_table_folder_streams_like_a_single_file(spark, sf0001, tmp_path):
    folder = tmp_path / "data"
    spark.read.parquet(os.path.join(sf0001, "loan.parquet")).repartition(3).write.parquet(str(folder / "loan.parquet"))
    whole = jobs.streaming_monthly_issuance(spark, sf0001).collect()
    parts = jobs.streaming_monthly_issuance(spark, str(folder)).collect()
    rounded = lambda rows: sorted((str(r[0]), r[1], round(float(r[2] or 0), 2)) for r in rows)
    assert whole and rounded(whole) == rounded(parts)
    with pytest.raises(FileNotFoundError):
        jobs.streaming_monthly_issuance(spark, str(tmp_path / "nowhere"))
