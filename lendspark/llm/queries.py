"""Corpus jobs over the tables of one data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import (
    collocations, contamination, html_text, language_id, mixing, ngram_join, packing, pii, topk_search, toxicity, warc)
from lendspark.sources.tables import read_table


def fold(id_column: str, folds: int) -> Column:
    """A fixed fold number for an id, from the CRC-32 of its digits."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of each document when sources weigh 3, 1, 2 and repeat at most twice."""
    return mixing.mixture(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90% or more."""
    return ngram_join.similarity_components(
        read_table(spark, data_dir, "documents"), words=3, similarity=Fraction(9, 10))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two folds of three."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language_id.language_profiles(docs.where(~F.coalesce(fold("doc_id", 3) == 1, F.lit(False))))
    return language_id.identify_languages(
        docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "text"), profiles).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return packing.pack(pieces)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts per kind, all spans, and a digest of the strict ones."""
    docs = read_table(spark, data_dir, "documents")
    found = pii.find_personal_data(docs, pii.learn_proposals(docs))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("strict"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return topk_search.top_k_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four folds of five."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then list what the archives hold."""
    found = warc.read_archives(spark, warc.archive_pages(read_table(spark, data_dir, "pages")))
    return found.select(
        F.expr("try_cast(regexp_extract(record_id, '(-?[0-9]+)>$', 1) AS long)").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(regexp_extract(refers_to, '(-?[0-9]+)>$', 1) AS long)").alias("refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and in which items."""
    found = contamination.find_benchmark_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last_word"] - h["first_word"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
