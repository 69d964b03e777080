"""Ordinal quality classifier: graded ratings from hashed text.

Ratings have an order: junk, doubtful, good.  A cumulative-link model gives every text
one score, the mean weight of its hashed words, and puts ordered thresholds on it, so
that all grades share the weights.  It yields the expected grade and, for selection,
the probability of at least a given grade.

The weights are fitted on at most ``TRAIN_ROWS`` labelled documents, chosen by a hash of
their id; everything else covers all rows.

Defined results for odd input: a null text counts as empty and is scored as such; rows
with a null label are not learned from; without labelled rows every document is kept,
with a probability of 1 and the highest grade; an empty table gives an empty result;
columns other than doc_id and text are not read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import documents, in_slices, labels, text_or_empty

TRAIN_ROWS = 8000
#: Weights for words, and as many again for their shapes and for the text as a whole.
HASHED = 1 << 15
STEPS, RATE, DECAY = 250, 0.2, 1e-5
GRADES = 3
#: A document stays if it is at least doubtful with this probability.
KEEP_GRADE, KEEP_PROBABILITY = 1, 0.5
#: Weight of the whole text's features, against 1 for all its words together.
WHOLE = 0.5
_TABLE_WORDS = 400_000
_SHAPES = ((re.compile(r"[^\W\d_]*[a-zß-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_a]+"), "A"), (re.compile(r"\d+"), "0"),
           (re.compile(r"([^\w\s])\1+"), r"\1"))


class _Features(dict):
    """Places of a word's weight and its shape's, as one number."""

    def __missing__(self, word: str) -> int:
        shape = word
        for part, sign in _SHAPES:
            shape = part.sub(sign, shape)
        place = zlib.crc32(word.lower().encode()) % HASHED << 32 | HASHED + zlib.crc32(shape[:8].encode()) % HASHED
        if len(self) < _TABLE_WORDS:
            self[word] = place
        return place


_features = _Features()


def text_features(text: str) -> tuple[np.ndarray, list[int]]:
    """Places of the weights of a text's words and shapes, and of the text as a whole."""
    words = text.split()
    n = len(words)
    packed = np.fromiter(map(_features.__getitem__, words), np.int64, n)
    fresh = len(set(zip(words, words[1:], words[2:]))) / (n - 2) if n > 2 else 1.0
    whole = [f"fresh {int(8 * fresh)}", f"length {min(n, 5000).bit_length()}"]
    return (np.concatenate([packed >> 32, packed & 0xFFFFFFFF]),
            [HASHED + zlib.crc32(name.encode()) % HASHED for name in whole])


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: str) -> float:
        words, whole = text_features(text)
        return float((self.weights[words].mean() if len(words) else 0.0) + WHOLE * self.weights[whole].sum())

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Per score, the probabilities of at least grade 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -500, 500)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray) -> Model:
    """Fit weights and thresholds to feature places and values by gradient steps."""
    sizes = np.array([len(places) for places, _ in rows])
    places, values = (np.concatenate(part) for part in zip(*rows))
    row = np.repeat(np.arange(len(rows)), sizes)
    weights = np.zeros(2 * HASHED)
    shares = [np.clip((grades >= k).mean(), 1e-3, 1 - 1e-3) for k in range(1, GRADES)]
    thresholds = np.array([np.log((1 - p) / p) for p in shares])
    mean, square = np.zeros(len(weights) + GRADES - 1), np.zeros(len(weights) + GRADES - 1)
    reached = grades[:, None] >= np.arange(1, GRADES)[None, :]
    for step in range(1, STEPS + 1):
        scores = np.bincount(row, weights[places] * values, len(rows))
        error = reached - Model(weights, thresholds).tails(scores)
        slope = np.concatenate([np.bincount(places, (error.sum(1) / len(rows))[row] * values, len(weights))
                                - DECAY * weights, -error.mean(0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        change = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        weights = weights + change[:len(weights)]
        thresholds = np.maximum.accumulate(thresholds + change[len(weights):])  # they keep their order
    return Model(weights, thresholds)


def graded(quality: Column, toxic: Column) -> Column:
    """Grade of a rated document: 0 junk, 1 well-formed but toxic, 2 good."""
    return F.when(quality == 0, 0).when(toxic == 1, 1).when((quality == 1) & toxic.isNotNull(), 2)


def train(docs: DataFrame, ratings: DataFrame, rows: int = TRAIN_ROWS) -> Model | None:
    """Fit the model on at most ``rows`` of the documents that ``ratings`` (doc_id, grade)
    rates; None if it rates none."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = [], []
            for text in batch["text"]:
                words, whole = text_features(text.as_py())
                at, counts = np.unique(words, return_counts=True)
                places.append(np.append(at, whole).astype(np.int32))
                values.append(np.append(counts / max(1, len(words)), np.full(len(whole), WHOLE)).astype(np.float32))
            yield pa.record_batch({"grade": batch["grade"], "places": pa.array(places, pa.list_(pa.int32())),
                                   "shares": pa.array(values, pa.list_(pa.float32()))})

    rated = ratings.filter("grade is not null and doc_id is not null").select("doc_id", "grade")
    share = rows / max(1, rated.count())
    if share < 1:  # a little more than needed, then exactly as many
        rated = rated.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_100_000 * share))
        rated = rated.orderBy(F.xxhash64("doc_id")).limit(rows)
    sample = (docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(rated), "doc_id")
              .select("grade", "text").mapInArrow(features, "grade int, places array<int>, shares array<float>")
              .limit(rows).toArrow())
    if not sample.num_rows:
        return None
    found = list(zip((x.values.to_numpy() for x in sample["places"]), (x.values.to_numpy() for x in sample["shares"])))
    return fit(found, sample["grade"].to_numpy())


def grade_column(model: Model | None) -> object:
    """A function of a text column: its expected grade and probability to stay."""
    shared = None if model is None else Model(model.weights.astype(np.float32), model.thresholds)

    @F.pandas_udf("expected_grade double, keep_probability double")
    def grade(texts):
        import pandas as pd
        if shared is None:
            return pd.DataFrame({"expected_grade": np.full(len(texts), GRADES - 1.0), "keep_probability": np.ones(len(texts))})
        tails = shared.tails(np.array([shared.score(text) for text in texts]))
        return pd.DataFrame({"expected_grade": tails.sum(1), "keep_probability": tails[:, KEEP_GRADE - 1]})

    return grade


def grade_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """One row per document: doc_id, expected_grade, keep_probability and kept."""
    found = docs.select("doc_id", grade_column(model)(text_or_empty()).alias("found"))
    return found.select("doc_id", "found.*").withColumn("kept", F.col("keep_probability") >= KEEP_PROBABILITY)


def keep_good_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` without those that the model rejects."""
    return docs.filter(grade_column(model)(text_or_empty())["keep_probability"] >= KEEP_PROBABILITY)


def rated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings of the labels table as grades."""
    return labels(spark, base_dir).select("doc_id", graded(F.col("quality"), F.col("toxic")).alias("grade"))


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of each row of the documents table, and whether it is kept."""
    docs = documents(spark, base_dir)
    return grade_documents(docs, train(docs, rated_documents(spark, base_dir)))
