"""Text normalisation: tokens, punctuation, word filter, stop words and stems.

The stage order is fixed: tokenise, strip punctuation, keep word tokens,
remove stop words, stem.  Stop words go before stemming, so a stem may equal a
stop word.  Everything here is a narrow, per-row projection.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiertext.functions import text as tx
from tiertext.functions.stemming import stem, stem_bag, stem_tokens

# Stop lists are small, fixed word lists; a larger one is almost surely a
# wrong input, and the list is held by the driver and shipped with the plan.
MAX_STOP_WORDS = 1_000_000


def stopword_table(words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct lines of a stop-word list, compared exactly (no trimming or folding)."""
    return words.select(column).distinct()


def stop_word_list(words: DataFrame, column: str = "word") -> list[str]:
    """Distinct lower-cased stop words, collected for the case-insensitive remover."""
    lowered = (
        words.select(F.lower(F.col(column)).alias("w"))
        .where(F.col("w").isNotNull() & (F.col("w") != ""))
        .distinct()
    )
    rows = lowered.limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list has more than {MAX_STOP_WORDS} distinct words")
    return sorted(r["w"] for r in rows)


def remove_stop_words(df: DataFrame, tokens_col: str, stop_words: list[str],
                      output_col: str | None = None) -> DataFrame:
    """Drop tokens equal to a stop word, ignoring case; order and repeats kept."""
    out = output_col or tokens_col
    tmp = f"__{out}_kept"
    remover = StopWordsRemover(
        inputCol=tokens_col, outputCol=tmp, stopWords=list(stop_words),
        caseSensitive=False, locale="en_US",
    )
    return remover.transform(df).withColumn(out, F.col(tmp)).drop(tmp)


def with_word_tokens(df: DataFrame, text_col: str = "text",
                     output_col: str = "tokens") -> DataFrame:
    """Add the word tokens of ``text_col``."""
    return df.withColumn(output_col, tx.word_tokens(text_col))


def with_content_tokens(df: DataFrame, stop_words: list[str], text_col: str = "text",
                        output_col: str = "tokens") -> DataFrame:
    """Word tokens without stop words (the input of stemming)."""
    return remove_stop_words(with_word_tokens(df, text_col, output_col), output_col, stop_words)


def with_terms(df: DataFrame, stop_words: list[str], text_col: str = "text",
               output_col: str = "terms") -> DataFrame:
    """The final term list of each row: content tokens replaced by their stems."""
    tmp = f"__{output_col}_tokens"
    staged = with_content_tokens(df, stop_words, text_col, tmp)
    return staged.withColumn(output_col, stem_tokens(tmp)).drop(tmp)


def with_term_bag(df: DataFrame, stop_words: list[str], text_col: str = "text",
                  output_col: str = "bag") -> DataFrame:
    """Each row's bag of final terms, ``array<struct<term, tf>>`` sorted by term.

    Stemming and counting happen in one Arrow pass, so no shuffle is needed
    to turn a document into its term frequencies.
    """
    tmp = f"__{output_col}_tokens"
    staged = with_content_tokens(df, stop_words, text_col, tmp)
    return staged.withColumn(output_col, stem_bag(tmp)).drop(tmp)


def token_stems(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """One row per distinct token with its stem and the number of rows containing it.

    Tokens are made distinct per row and counted with a partial aggregation, so
    only distinct tokens reach the stemmer.
    """
    counted = (
        df.select(F.explode(F.array_distinct(tokens_col)).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counted.select("token", stem("token").alias("stem"), "n_rows")
