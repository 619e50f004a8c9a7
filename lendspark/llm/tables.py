"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendspark.session import new_scratch_path


BATCH_ROWS = 2000
"""Rows sent to a Python worker at a time; the default of 10,000 takes much memory with texts and vectors."""


def send_small_batches(docs: DataFrame) -> None:
    """Bound the memory that Python workers need for the session's functions on texts and vectors."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps start from files that outlive any executor, and Spark knows
    the table's true size when it decides whether a join can broadcast it.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Interim:
    """A large intermediate table in the shared folder, which its maker removes once it is used up."""

    def __init__(self, df: DataFrame, label: str):
        self._spark = df.sparkSession
        self._path = new_scratch_path(self._spark, label)
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def remove(self) -> None:
        """Delete the table; nothing may read ``rows`` afterwards."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
