"""Text encoders that turn a text column into fixed-length embedding vectors.

``hashed_term_embedding`` needs no model: it lower-cases, splits on anything
that is not a letter, digit or underscore, hashes each token into one of
``dim`` buckets and counts them -- all native Spark expressions, so texts of
any length are processed in parallel.  ``model_embedding`` runs a caller's
batch encoder (an ONNX or tokenizer-based model, say) inside Arrow-batched
pandas UDF calls.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.functions.vectors import l2_normalized

TOKEN_SPLIT = r"[^\p{L}\p{N}_]+"


def hashed_term_embedding(df: DataFrame, id_col: str, text_col: str, dim: int = 64,
                          normalize: bool = True) -> DataFrame:
    """``(id, embedding)`` with hashed term counts of ``text_col`` in ``dim`` buckets.

    A text's tokens are exploded and counted per (id, bucket) with a partially
    combined aggregate, so one long text does not weigh on one task; at most
    ``dim`` bucket counts per id are then assembled into the vector.  Texts
    with no token (null, empty) get an all-zero vector, or null once
    normalised.
    """
    tokens = df.select(F.col(id_col).alias("__id"),
                       F.explode_outer(F.split(F.lower(F.col(text_col)), TOKEN_SPLIT))
                       .alias("__tok"))
    counted = (tokens.where(F.col("__tok").isNotNull() & (F.col("__tok") != ""))
               .groupBy("__id", F.pmod(F.xxhash64("__tok"), F.lit(dim)).alias("__b"))
               .agg(F.count(F.lit(1)).cast("double").alias("__n")))
    per_id = counted.groupBy("__id").agg(
        F.map_from_entries(F.collect_list(F.struct("__b", "__n"))).alias("__m"))
    dense = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(dim - 1).cast("long")),
                        lambda i: F.coalesce(F.col("__m")[i], F.lit(0.0)))
    vectors = df.select(F.col(id_col).alias("__id")).distinct().join(per_id, "__id", "left")
    emb = dense if not normalize else l2_normalized(dense)
    return vectors.select(F.col("__id").alias(id_col), emb.alias("embedding"))


def model_embedding(df: DataFrame, id_col: str, text_col: str,
                    encode: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """``(id, embedding)`` from a caller's batch encoder, run in Arrow batches.

    ``encode`` maps a list of texts to a ``(n, dim)`` array.  Null texts give
    null embeddings.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def embed(texts: pd.Series) -> pd.Series:
        present = np.flatnonzero(texts.notna().to_numpy())
        out = [None] * len(texts)
        if len(present):
            vecs = np.asarray(encode(texts.iloc[present].tolist()), dtype=float)
            for i, vec in zip(present, vecs):
                out[i] = vec.tolist()
        return pd.Series(out, dtype=object)

    return df.select(F.col(id_col), embed(F.col(text_col)).alias("embedding"))
