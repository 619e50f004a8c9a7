"""Reading a folder of text files (SQL queries, Python sources) as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_corpus(spark: SparkSession, directory: str, glob: str = "*.sql",
                     recursive: bool = False, key: str = "name") -> DataFrame:
    """``(key, text)``: one row per file matching ``glob``, with the whole file as text.

    ``key`` is the file's base name; with ``recursive`` files in sub-folders are
    read too and the key is the path relative to ``directory``.  Each file is
    read whole by one task, and files are spread over tasks.
    """
    reader = (spark.read.option("pathGlobFilter", glob)
              .option("recursiveFileLookup", str(recursive).lower()))
    df = reader.text(directory, wholetext=True).select(F.col("_metadata.file_path").alias("__path"),
                                       F.col("value").alias("text"))
    root = directory.rstrip("/") + "/"
    if recursive:
        name = F.regexp_replace(F.regexp_replace("__path", "^file:", ""),
                                "^" + _literal_regex(root.replace("file:", "")), "")
    else:
        name = F.element_at(F.split("__path", "/"), -1)
    return df.select(name.alias(key), "text")


def _literal_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
