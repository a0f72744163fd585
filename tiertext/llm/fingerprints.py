"""Document fingerprints from spot signatures, in built-in functions only.

Common words are anchors that stand all over a text.  Each anchor with the chain
of content words that follows it is a signature, and so is each further chain up
to the next anchor; their set is the fingerprint.  Markup, boilerplate lists and small edits change few
signatures, so the Jaccard likeness of two sets tells how much text two
documents share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiertext.llm.common import read, stored, text_or_empty

# The most common function words of English, German, French and Spanish.
ANCHORS = (
    "the of and to a in is that for it was on are as with be by this from or an "
    "der die das und den von zu ein eine im ist nicht mit sich auf für "
    "le la les de des et en un une du que est pour dans par "
    "el los las y del se por con una al lo").split()
CHAIN = 3


def signatures(text: Column) -> Column:
    """Sorted distinct hashes of a text's spot signatures.

    Case and punctuation don't count.  Every content word is in a signature.  A
    text of anchors only is read as chains of three words, a text without words
    has the one signature of the empty chain.
    """
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    anchor = f"(?:{'|'.join(ANCHORS)})(?![^ ])"
    content = f"(?!{anchor})[^ ]+"
    spots = F.regexp_extract_all(words, F.lit(
        f"(?<![^ ])(?:{anchor}(?: {content}){{1,{CHAIN}}}|{content}(?: {content}){{0,{CHAIN - 1}}})"), F.lit(0))
    chains = F.regexp_extract_all(words, F.lit("[^ ]+(?: [^ ]+){0,2}"), F.lit(0))
    found = F.when(F.size(spots) > 0, spots).when(F.size(chains) > 0, chains).otherwise(F.array(F.lit("")))
    return F.array_sort(F.array_distinct(F.transform(found, lambda s: F.xxhash64(s))))


def likeness(one: Column, other: Column) -> Column:
    """Jaccard likeness of two signature sets."""
    shared = F.size(F.array_intersect(one, other))
    return shared / (F.size(one) + F.size(other) - shared)


def digest(signature_set: Column) -> Column:
    """A fingerprint as a short string, equal for equal signature sets."""
    return F.sha2(F.array_join(signature_set.cast("array<string>"), ","), 256)


def similar_documents(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of documents anywhere in the table whose signature sets have a likeness of ``least`` or more.

    One row for each: doc_id, other_id (the smaller one) and likeness.  Documents with
    equal sets are paired with the first of them only, which stands for all of them in
    the other pairs.

    Sets that are alike enough have similar sizes, and share one of their rarest
    signatures: of n, all but ``least * n`` and one more.  So sets are dealt out by
    size, joined on these signatures, and compared as a whole.
    """
    if not 0 < least < 1:
        raise ValueError("least must be between 0 and 1")
    sets = stored(documents.select("doc_id", signatures(text_or_empty()).alias("marks"))
                  .withColumn("code", digest(F.col("marks"))), "signature-sets")
    firsts = sets.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    copies = (sets.select("doc_id", "code").join(firsts, "code").where("doc_id > first_id")
              .select("doc_id", F.col("first_id").alias("other_id"), F.lit(1.0).alias("likeness")))
    distinct = sets.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "marks")

    marks = distinct.select("doc_id", F.explode("marks").alias("mark"))
    by_rarity = (marks.join(marks.groupBy("mark").agg(F.count("*").alias("n")), "mark")
                 .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "mark"))).alias("marks"))
                 .withColumn("size", F.size("marks")))
    # The small margins keep pairs that rounding would put just outside a bound; the comparison decides.
    kept = F.col("size") - F.ceil(F.col("size") * least - 1e-6).cast("int") + 1
    rare = stored(by_rarity.select("doc_id", "size", F.explode(F.slice("marks", F.lit(1), kept)).alias("mark"))
                  .select("doc_id", "size", "mark.mark"), "rare-signatures")

    def part(size: Column) -> Column:
        return F.floor(F.log(size) / -math.log(least))

    size = F.col("size")
    small = rare.select(F.col("doc_id").alias("a"), size.alias("size_a"), "mark",
                        F.explode(F.sequence(part(size), part(size / least + 1e-6))).alias("part"))
    large = rare.select(F.col("doc_id").alias("b"), size.alias("size_b"), "mark", part(size).alias("part"))
    pairs = (small.join(large, ["mark", "part"])
             .where((F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b"))))
             .where(F.col("size_a") >= F.col("size_b") * least - 1e-6).select("a", "b").distinct())
    for side in "ab":
        pairs = pairs.join(distinct.select(F.col("doc_id").alias(side), F.col("marks").alias(f"marks_{side}")), side)
    alike = (pairs.select(F.greatest("a", "b").alias("doc_id"), F.least("a", "b").alias("other_id"),
                          likeness(F.col("marks_a"), F.col("marks_b")).alias("likeness")).where(F.col("likeness") >= least))
    return copies.unionByName(alike)


def with_next(documents: DataFrame, columns: list[str], derived: dict[str, Column]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` and ``derived`` of the document with the next lower doc_id.

    The lowest is followed by the highest.  Documents are dealt out by ranges of
    doc_id, four for each shuffle partition; only the first document of each
    range is read a second time, to follow the last one of the range before.
    """
    spark = documents.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)])).first()[0] or []
    ranged = documents.withColumn("_range", F.size(F.filter(F.lit(sorted(set(cuts))), lambda c: c < F.col("doc_id"))))
    heads = ranged.groupBy("_range").agg(F.max("doc_id").alias("_head"))
    after = F.coalesce(F.lead("_head").over(Window.orderBy(F.desc("_range"))), F.max("_head").over(Window.partitionBy()))
    follower = F.struct(*columns, *derived)
    first = (ranged.drop("_range").join(heads.select(F.col("_range").alias("_before"), after.alias("doc_id")), "doc_id")
             .withColumns(derived).select("_before", follower.alias("_first")))
    order = Window.partitionBy("_range").orderBy(F.desc("doc_id"))
    return (ranged.repartition("_range").withColumns(derived)
            .withColumn("next", F.lead(follower).over(order))
            .join(first, F.col("_range") == F.col("_before"))
            .withColumn("next", F.coalesce("next", "_first")).drop("_range", "_before", "_first"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it is to an edited copy and to the next document.

    The edited copy has the start of the next document in place of its last third.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", text_or_empty().alias("text"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring(F.col("next.text"), F.lit(1), third))
    return (with_next(documents, ["text"], {"marks": signatures(F.col("text"))})
            .withColumn("edited", edited).withColumn("edited_marks", signatures(F.col("edited")))
            .select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    digest(F.col("marks")).alias("fingerprint"), digest(F.col("edited_marks")).alias("edited_fingerprint"),
                    likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                    likeness(F.col("marks"), F.col("next.marks")).alias("near_next")))
