"""Toxicity: subword embeddings averaged into a linear softmax.

Whole texts are cut into short passages, each a bag of character n-grams of three
to five bytes, taken inside words with their boundaries.  Each hashed n-gram has
an embedding; the average over the bag goes through a linear softmax, and both
are trained together.  A text scores as its worst passage, so one insult in a
long text counts as much as in a short one.  An unseen misspelling shares most n-grams with the word it disguises.

Training runs in numpy on a bounded sample of labelled texts.  As the classifier
is linear in the embeddings, scoring needs one number per n-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.llm.common import mix, read, text_bytes, text_or_empty, text_slices
from tiertext.session import ship_package

BUCKETS = 1 << 18
GRAM_SIZES = (3, 4, 5)
PASSAGE_WORDS = 16
LEAST_TEXTS = 3
TRAIN_SLICE_BYTES = 1 << 19
TRAIN_GRAMS = 1 << 21  # n-grams that training holds in double precision at once
FLOOR = 1e-4  # of a slope's usual size, so that n-grams with little evidence move little


def _fold() -> np.ndarray:
    """Lower-case ASCII letters; white space and punctuation become a word boundary."""
    table = np.arange(256, dtype=np.uint64)
    table[ord("A"):ord("Z") + 1] += 32
    word = np.zeros(256, dtype=bool)
    word[0x80:] = word[ord("0"):ord("9") + 1] = word[ord("a"):ord("z") + 1] = word[ord("A"):ord("Z") + 1] = True
    table[~word] = 0
    return table


FOLD = _fold()


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage and bucket of every n-gram, and the text of every passage (at least one a text)."""
    data, sizes = text_bytes(texts)
    ends = np.cumsum(sizes + 2)
    starts = ends - sizes - 2
    symbol = np.zeros(len(data) + 2 * len(sizes), dtype=np.uint64)
    inside = np.ones(len(symbol), dtype=bool)
    inside[ends - 1] = inside[starts] = False
    symbol[inside] = FOLD[data]
    word = np.cumsum(np.diff(symbol == 0, prepend=True) & (symbol != 0))
    text = np.repeat(np.arange(len(sizes)), sizes + 2)
    piece = (word - word[starts][text]) // PASSAGE_WORDS
    new = np.diff(piece, prepend=-1) != 0
    new[starts] = True
    passage, text_of = np.cumsum(new) - 1, text[new]
    owners, buckets = [np.zeros(0, int)], [np.zeros(0, int)]
    code, clean = symbol, np.ones(len(symbol), dtype=bool)
    for n in range(2, min(max(GRAM_SIZES), len(symbol)) + 1):
        clean = clean[:-1] & ((symbol[n - 2:-1] != 0) | (n == 2))
        code = code[:-1] * np.uint64(256) + symbol[n - 1:]
        if n in GRAM_SIZES:
            at = np.flatnonzero(clean)
            owners.append(passage[at + 1])
            buckets.append((mix(code[at] + np.uint64(n << 56)) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets), text_of


class SubwordClassifier:
    """Subword embeddings and a softmax over their average in a passage.

    A text is as toxic as its worst passage.  Labels name texts, not passages:
    training starts from all passages under their text's label, then keeps the
    most toxic one of each toxic text and the most toxic ones of each clean text.
    """

    def __init__(self, dimensions: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.embedding = draw.normal(0, 0.1, (BUCKETS, dimensions))
        self.output = draw.normal(0, 1.0, (dimensions, 2))
        self.bias = np.zeros(2)

    def fit(self, texts: pa.Array, labels: np.ndarray, rounds: int = 4, hard_passages: int = 4) -> SubwordClassifier:
        """Train on texts labelled 1 (toxic) or 0."""
        bags, n_passages, n_texts, frequency = [], 0, 0, np.zeros(BUCKETS, dtype=np.int64)
        for part in text_slices(texts, TRAIN_SLICE_BYTES):
            owner, bucket, text_of = subwords(part)
            frequency += np.bincount(np.unique(text_of[owner] * BUCKETS + bucket) % BUCKETS, minlength=BUCKETS)
            bags.append(((owner + n_passages).astype(np.int32), bucket.astype(np.int32), text_of + n_texts))
            n_passages, n_texts = n_passages + len(text_of), n_texts + len(part)
        owner, bucket, text_of = (np.concatenate(x) for x in zip(*bags, strict=True))
        # An n-gram of one or two texts says nothing about others; it counts as length only.
        size = np.bincount(owner, minlength=n_passages)
        common = frequency >= LEAST_TEXTS
        self.embedding[~common] = 0
        owner, bucket = owner[common[bucket]], bucket[common[bucket]]
        chosen = np.ones(n_passages, dtype=bool)
        for _ in range(rounds):
            used = chosen[owner]
            renumbered = np.cumsum(chosen) - 1
            self._train(renumbered.astype(np.int32)[owner[used]], bucket[used], size[chosen], labels[text_of[chosen]])
            order = np.lexsort((-self._passage_logits(owner, bucket, size), text_of))
            rank = np.arange(n_passages) - np.searchsorted(text_of, text_of)
            worst = np.zeros(n_passages, dtype=bool)
            worst[order] = rank < np.where(labels[text_of] == 1, 1, hard_passages)
            chosen = worst
        return self

    def _train(self, owner: np.ndarray, bucket: np.ndarray, size: np.ndarray, labels: np.ndarray, steps: int = 40, rate: float = 0.05) -> None:
        """Full-batch steps of Adam on all parameters; both classes weigh the same."""
        n = len(labels)
        runs = [slice(start, start + TRAIN_GRAMS) for start in range(0, len(owner), TRAIN_GRAMS)]
        share = 1 / np.maximum(size, 1)
        target = np.eye(2)[labels]
        weight = (1 / np.maximum(target.sum(0), 1))[labels][:, None] / 2
        values = (self.embedding, self.output, self.bias)
        state = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
        for step in range(1, steps + 1):
            by_gram = self.embedding @ self.output
            sums = [sum(np.bincount(owner[run], by_gram[bucket[run], c], minlength=n) for run in runs) for c in (0, 1)]
            logit = np.stack(sums, 1) * share[:, None] + self.bias if runs else np.tile(self.bias, (n, 1))
            p = np.exp(logit - logit.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - target) * weight
            shared = error * share[:, None]
            pull = np.zeros((BUCKETS, 2))
            for run in runs:
                for c in (0, 1):
                    pull[:, c] += np.bincount(bucket[run], shared[owner[run], c], minlength=BUCKETS)
            slopes = (pull @ self.output.T, self.embedding.T @ pull, error.sum(0))
            for value, slope, (first, second) in zip(values, slopes, state, strict=True):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + FLOOR)

    def gram_weights(self) -> np.ndarray:
        """What each n-gram adds to the toxic class over the clean one."""
        return self.embedding @ (self.output[:, 1] - self.output[:, 0])

    def _passage_logits(self, owner: np.ndarray, bucket: np.ndarray, size: np.ndarray) -> np.ndarray:
        weights, sums = self.gram_weights(), np.zeros(len(size))
        for start in range(0, len(owner), TRAIN_GRAMS):
            run = slice(start, start + TRAIN_GRAMS)
            sums += np.bincount(owner[run], weights[bucket[run]], minlength=len(size))
        return sums / np.maximum(size, 1) + self.bias[1] - self.bias[0]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each whole text is toxic."""
        found = [np.zeros(0)]
        for part in text_slices(texts):
            owner, bucket, text_of = subwords(part)
            logits = self._passage_logits(owner, bucket, np.bincount(owner, minlength=len(text_of)))
            found.append(np.maximum.reduceat(logits, np.searchsorted(text_of, np.arange(len(part)))))
        return 1 / (1 + np.exp(-np.concatenate(found)))


def train(documents: DataFrame, labels: DataFrame, texts_per_class: int = 1000) -> SubwordClassifier:
    """Fit on the texts of at most ``texts_per_class`` labels of each class, drawn by a hash of their id.

    ``documents`` has the columns doc_id and text, ``labels`` doc_id and toxic (0 or 1;
    others are ignored).  The labels are drawn first and are few, so no text is
    shuffled to find theirs.  Without texts of both classes every text scores one half.
    """
    drawn = [labels.where(F.col("toxic") == label).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class) for label in (0, 1)]
    table = (documents.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
             .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).toArrow().sort_by("doc_id").combine_chunks())
    model = SubwordClassifier()
    if len(table["toxic"].unique()) < 2:
        model.output[:] = 0
        return model
    return model.fit(table["text"].combine_chunks(), table["toxic"].to_numpy().astype(np.int64))


def with_toxicity(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic; null texts are empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return documents.withColumn("score", score(text_or_empty()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    ship_package(spark)
    documents = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = train(documents, labels)
    return with_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
