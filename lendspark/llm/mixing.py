"""Mix the sources of a corpus to target weights, measured in words.

A document gets a random key from its content, so each source has one fixed
random order.  Prefix sums of the word counts along that order say where a
source's budget ends; documents before that point are taken, the one on it is
taken in part, and a budget larger than the source repeats it whole first.

The prefix sums are taken in two levels: over key ranges, then over the
documents of the one range in which the budget ends.  Both levels hold about
the square root of a source's documents, so even a source with most of the
corpus is never sorted in one task.  All steps are built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_KEY_BITS = 31


def _measured(docs: DataFrame) -> DataFrame:
    """The input row with its source, size in words and random key; other columns can't clash."""
    return docs.select(
        F.struct(*docs.columns).alias("row"), F.col("doc_id"), F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("key"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_epochs: float) -> DataFrame:
    """Add ``target`` words to ``sizes(source, source_size, ...)``, one row per source.

    Sources take ``weights`` in turn, in order of name with the null source
    last, and share ``share`` times all words.  No target exceeds
    ``max_epochs`` times its source; what that cuts off goes to the others by
    weight.  The result is the level at which sources are filled: of the levels
    that follow from capping the first k sources, the highest is the one that
    spends the whole budget.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int") + 1)
    capped = sizes.withColumn("weight", weight).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_epochs)))
    soonest_full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everywhere = Window.partitionBy()
    budget = F.lit(float(share)) * F.sum("source_size").over(everywhere)
    full = F.coalesce(F.sum("cap").over(soonest_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(soonest_full.rowsBetween(0, Window.unboundedFollowing))
    levels = capped.withColumn("level", (budget - full) / open_weight)
    return levels.withColumn(
        "target", F.greatest(F.lit(0.0), F.least("cap", F.max("level").over(everywhere) * F.col("weight")))
    ).drop("weight", "cap", "level")


def source_cuts(measured: DataFrame, weights: Sequence[float], share: float,
                max_epochs: float) -> DataFrame:
    """One row per source: its size, target, whole repeats, and where the rest of its budget ends.

    Documents whose key is below ``cut_key`` are taken once more, and those on
    it give their first ``cut_words`` words.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = stored(
        source_targets(sizes, weights, share, max_epochs)
        .withColumn("repeats", F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long"))
        .withColumn("rest", F.floor("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.sqrt("n")).cast("long")), "source-targets")

    position = F.shiftrightunsigned("key", 64 - _KEY_BITS)
    ranged = measured.join(
        targets.select(F.col("source").alias("name"), "ranges", "rest"), _same("source", "name")
    ).withColumn("position", position).withColumn(
        "range", F.shiftright(F.col("position") * F.col("ranges"), _KEY_BITS)).drop("name", "ranges")
    along = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("held")).withColumn(
        "before", F.coalesce(F.sum("held").over(along), F.lit(0))).where(
        "before <= rest AND rest < before + held").select(
        F.col("source").alias("name"), F.col("range").alias("last_range"), "before")
    inside = Window.partitionBy("source").orderBy("position", "key").rowsBetween(
        Window.unboundedPreceding, -1)
    final = ranged.join(last, _same("source", "name") & (F.col("range") == F.col("last_range"))).groupBy(
        "source", "position", "key", "size", "rest", "before").agg(F.count("*").alias("rows"))
    cut = final.withColumn("held", F.col("rows") * F.col("size")).withColumn(
        "start", F.col("before") + F.coalesce(F.sum("held").over(inside), F.lit(0))).where(
        "start <= rest AND rest < start + held").select(
        F.col("source").alias("name"), F.struct("position", "key").alias("cut_key"),
        F.floor((F.col("rest") - F.col("start")) / F.col("rows")).alias("cut_words"))
    return stored(targets.join(cut, _same("source", "name"), "left").select(
        F.col("source").alias("name"), "source_size", "target", "repeats", "cut_key", "cut_words"),
        "source-cuts")


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _with_taken(measured: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``extra``, the words taken besides the whole repeats, and the source's figures."""
    key = F.struct(F.shiftrightunsigned("key", 64 - _KEY_BITS).alias("position"), "key")
    extra = F.when(key < F.col("cut_key"), F.col("size")).when(
        key == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    return measured.join(cuts, _same("source", "name")).withColumn("extra", extra.cast("long"))


def mixture(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
            max_epochs: float = 2) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per
    input row: ``doc_id``, ``source``, ``size`` in words (0 for a null text),
    ``source_size``, the source's ``target`` and ``taken``, repeats counted.
    Each source's taken words equal its target rounded down; equal rows on the
    cut share what is left evenly, which can leave fewer words than such rows.
    The same input always gives the same mix.
    """
    measured = stored(_measured(docs).drop("row"), "document-sizes")
    cuts = source_cuts(measured, weights, share, max_epochs)
    return _with_taken(measured, cuts).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("repeats") * F.col("size") + F.col("extra")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                    max_epochs: float = 2) -> DataFrame:
    """The mixed corpus itself: ``docs`` with rows left out or repeated as ``mixture`` says.

    The document on which a source's budget ends keeps only the words inside
    the budget, and its ``n_chars``, where there is such a column, follows.
    Documents without words stay as long as their source is repeated whole.
    """
    measured = _measured(docs)
    cuts = source_cuts(stored(measured.drop("row"), "document-sizes"), weights, share, max_epochs)
    begun = F.array_join(F.slice(F.split("row.text", _WORD_END), 1, F.col("extra").cast("int")), "")
    whole = F.array_repeat(F.col("row.text"), (
        F.col("repeats") + (F.col("extra") == F.col("size")).cast("long")
        * (F.col("size") > 0).cast("long")).cast("int"))
    texts = F.when((F.col("extra") > 0) & (F.col("extra") < F.col("size")),
                   F.concat(whole, F.array(begun))).otherwise(whole)
    mixed = _with_taken(measured, cuts).select("row", F.explode(texts).alias("mixed_text"))
    new = {"text": F.col("mixed_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("mixed_text").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
