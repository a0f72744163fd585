"""Text stages: tokens, punctuation, word filter, stop words and Porter stems."""

from __future__ import annotations

from pyspark.sql import functions as F

from tiertext.functions import text as tx
from tiertext.functions.porter import porter_stem
from tiertext.operators import normalize as nz


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v array<string>")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_punctuation_cases(spark):
    tokens = [",oak", "(elm", ">ash", "oak.", "elm]", "ash'", "x-y", "x.y", "oak?!?", 'elm!!"',
              ".x.", ")x", ")", "))", ".."]
    got = _one(spark, tx.strip_punctuation, tokens)
    assert got == ["oak", "elm", "ash", "oak", "elm", "ash", "x-y", "x.y", "oak", "elm",
                   "x", ")x", ")", ")", ""]


def test_word_filter_examples(spark):
    got = _one(spark, lambda c: tx.keep_word_tokens(tx.strip_punctuation(c)),
               ["x-y", "x:y", "don't", "x.y", "abc1", "café", "--"])
    assert got == ["x-y", "x:y", "don't"]


def test_tokenize_splits_at_ascii_whitespace_only(spark):
    df = spark.createDataFrame([("A\tb C\x0bd\r\n e  ",), (None,), ("   ",)], "text string")
    got = [r["t"] for r in df.select(tx.tokenize("text").alias("t")).collect()]
    assert got == [["a", "b c", "d", "e"], [], []]


def test_porter_stems():
    pairs = {"Gardens": "Garden", "gardening": "garden", "painters": "painter", "happily": "happili",
             "hopefully": "hopefulli", "organization": "organ", "flies": "fli", "triplicate": "triplic",
             "Cities": "Citi", "oscillators": "oscil", "caresses": "caress", "ponies": "poni",
             "agreed": "agre", "hopping": "hop", "happy": "happi", "relational": "relat",
             "generalization": "gener", "adjustable": "adjust", "controll": "control",
             "sky": "sky", "running": "run", "conditional": "condit", "electricity": "electr"}
    for word, stem in pairs.items():
        assert porter_stem(word) == stem, word


def test_stop_words_ignore_case_and_keep_order(spark):
    df = spark.createDataFrame([("The Cat and THE dog and the cat",)], "text string")
    out = nz.with_content_tokens(df, ["the", "and"]).first()["tokens"]
    assert out == ["cat", "dog", "cat"]


def test_terms_and_bags_agree(spark):
    # Made-up text for the test.
    df = spark.createDataFrame([("Running runs runner; the RUNNING dogs!",), ("",), (None,)],
                               "text string")
    terms = [r["terms"] for r in nz.with_terms(df, ["the"]).collect()]
    bags = [r["bag"] for r in nz.with_term_bag(df, ["the"]).collect()]
    assert terms[0] == ["run", "run", "runner", "run", "dog"]
    assert [(b["term"], b["tf"]) for b in bags[0]] == [("dog", 1), ("run", 3), ("runner", 1)]
    assert terms[1:] == [[], []] and bags[1:] == [[], []]
