"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, as often as it may repeat
them.  A document's virtual finish time is the number of words its source has
queued up to its end, divided by the source's target.  All queues advance at the
same virtual speed, so in the order of finish times every stretch of the mix
has the target proportions, and the total budget is spent at time 1.  What
finishes later is left out, and the document that spans time 1 is cut there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiertext.llm.common import read, text_or_empty
from tiertext.llm.ordering import even_blocks, running_total, shuffled

WORD = r"[^\x20\x09-\x0D]+"


def word_count(column: str = "text") -> Column:
    """Number of words in a text; 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    The budget, a multiple of all words, is shared by weight; weights go round
    over the sources in code point order, null last.  No source gives more than
    ``repeats`` times its words; what it can't give is shared among the others.
    """
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_at", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_at") % len(weights) + 1).cast("int"))
    most = F.col("source_size") * repeats
    # By rising share of what a source can give: those before the first source that isn't used up are used up.
    before = Window.orderBy(F.col("_most") / F.col("_weight"), "_at").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("_most").over(before), F.lit(0))
    weights_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    return (sources.withColumn("_weight", weight).withColumn("_most", most)
            .withColumn("_level", left / weights_left)
            .withColumn("_level", F.when(F.col("_most") > F.col("_level") * F.col("_weight"), F.col("_level")))
            .withColumn("target", F.when(F.col("_level").isNull(), F.col("_most"))
                        .otherwise(F.max("_level").over(everything) * F.col("_weight")).cast("double"))
            .select("source", "source_size", "target"))


def queue(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, repeats: int = 2) -> DataFrame:
    """Add size, source_size, target, ``queued`` (words of the source up to the document's end) and ``taken``.

    ``documents`` has the columns doc_id, source and size.  ``taken`` counts the
    words that the mix takes from the document, repeats included.
    """
    targets = source_targets(documents, weights, budget, repeats).select(
        F.col("source").alias("_source"), "source_size", "target")
    queued = running_total(documents, ["source"], shuffled("doc_id"), F.col("size"), "queued", even_blocks(documents))
    with_target = queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return with_target.withColumn("taken", sum(_taken(F.lit(turn)) for turn in range(repeats)))


def _taken(turn: Column) -> Column:
    """Words taken from a document when its source is queued for the given time, counted from 0."""
    left = F.floor("target") - turn * F.col("source_size") - F.col("queued") + F.col("size")
    return F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long")


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mixed documents in the order of the mix, with the columns of ``documents``.

    A repeated document has a row for each time; the last document of a source
    may be cut after a whole word.  Null sources are one source.  Documents
    without a word take no part.
    """
    sized = documents.select("doc_id", "source", word_count().alias("size"))
    turns = (queue(sized, weights, budget, repeats)
             .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
             .withColumn("_words", _taken(F.col("_turn"))).where("_words > 0")
             .select(F.col("doc_id").alias("_doc"), "_words", (F.col("_words") < F.col("size")).alias("_cut"),
                     ((F.col("_turn") * F.col("source_size") + F.col("queued")) / F.col("target")).alias("_finish")))
    words = F.regexp_extract_all(F.col("text"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    start = F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), "")
    mixed = documents.join(turns, F.col("doc_id") == F.col("_doc")).withColumn("text", F.when(F.col("_cut"), start).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.orderBy("_finish", "doc_id").select(documents.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes from every document, with its source's size and target."""
    sized = read(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    return queue(sized).select("doc_id", "size", "source_size", "target", "taken")
