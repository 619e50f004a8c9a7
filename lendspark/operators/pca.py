"""Principal-component projection of an embedding column.

The covariance of the vectors is aggregated across the cluster by MLlib's
``PCA`` (a ``dim x dim`` Gramian, summed in a tree); only that small matrix is
decomposed on the driver.  Projections are then plain column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _dot_with(c: str, weights: np.ndarray):
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(F.col(c), w, lambda x, y: x * y), F.lit(0.0),
                       lambda acc, x: acc + x)


def principal_components(df: DataFrame, column: str = "embedding", k: int = 2
                         ) -> tuple[np.ndarray, np.ndarray]:
    """Column means and the top ``k`` principal directions (``dim x k``).

    Each direction's sign is fixed so its largest-magnitude entry is positive.
    Without any vector there are no directions to find, and both are zeros.
    """
    vec = df.select(array_to_vector(F.col(column)).alias("__v"))
    if vec.isEmpty():
        return np.zeros(1), np.zeros((1, k))
    model = PCA(k=k, inputCol="__v", outputCol="__p").fit(vec)
    pcs = model.pc.toArray().copy()
    for j in range(pcs.shape[1]):
        i = int(np.argmax(np.abs(pcs[:, j])))
        if pcs[i, j] < 0:
            pcs[:, j] = -pcs[:, j]
    mean = vec.select(Summarizer.mean(F.col("__v")).alias("m")).first()["m"].toArray()
    return mean, pcs


def project(df: DataFrame, mean: np.ndarray, pcs: np.ndarray, column: str = "embedding",
            names: tuple[str, ...] = ("pc1", "pc2")) -> DataFrame:
    """Add the centred projections of ``column`` on each direction of ``pcs``."""
    out = df
    for j, name in enumerate(names[: pcs.shape[1]]):
        offset = float(mean @ pcs[:, j])
        out = out.withColumn(name, _dot_with(column, pcs[:, j]) - F.lit(offset))
    return out
