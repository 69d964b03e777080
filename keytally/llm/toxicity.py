"""Toxicity scores from a learned lexicon that also finds misspelled terms.

The lexicon holds word stems that labelled toxic documents use and others don't, unless
they quote them.  It is a trie, and a word is looked up by walking the trie together with a Levenshtein
automaton of the word: a branch is left as soon as no continuation can be within the
allowed edits.  So "idi0t" or "idioots" find "idiot" without comparing all terms.

Labels may be wrong in part.  A stem is telling if toxic documents use it more than chance
explains and far more often than others do; a stem that they use more often, but not by
far, is a hint, which counts for less and has to be spelled exactly.

A term that is quoted or reported says little about the text itself.  The words around
each finding are therefore weighed: quotation marks and verbs of saying against words
that address somebody.  A logistic model of the counts of direct and quoted findings,
exact, misspelled and hints, gives the score.

Lexicon and model are learned from at most ``TRAIN_ROWS`` labelled documents, chosen by
a hash of their id; everything else covers all rows.

Defined results for odd input: a null text counts as empty and gets the score of a text
without findings; rows with a null label are not learned from; without toxic labelled
rows the lexicon is empty and all scores are low; an empty table gives an empty result;
columns other than doc_id and text are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import documents, in_slices, labels, text_or_empty

TRAIN_ROWS = 16_000
STEM_LETTERS = range(4, 9)
#: Stems of at least this many letters may be misspelled by one edit.
EDIT_LETTERS = 5
MOST_TERMS = 2000
#: A stem needs this many toxic documents.
LEAST_DOCS = 3
#: The toxic share of the documents that use a stem unquoted, for telling stems and for hints.
TELLING_SHARE, HINT_SHARE = 0.8, 0.5
#: A longer stem replaces one that it begins with if this share of the toxic documents has it.
SAME_USE = 0.95
#: Words on each side of a finding that tell quotation from abuse.
CONTEXT = 8
QUOTE_MARKS = frozenset("\"“”„«»>")
QUOTING = frozenset("said says wrote writes called quote quoted reported sagte sagt schrieb nannte "
                    "dit écrit appelé dijo dice escribió llamó".split())
ADDRESSING = frozenset("you your you're yourself du dich dir dein deine ihr euch tu toi ton vous votre "
                       "tú ti usted ustedes eres".split())
_TABLE_WORDS = 400_000
EXACT, MISSPELLED, HINT = 1, 2, 3


def _begins(node: dict, word: str) -> bool:
    """Whether ``word`` begins with a term below ``node`` that may be misspelled."""
    for letter in word:
        node = node.get(letter)
        if node is None:
            return False
        if node.get(""):
            return True
    return False


class Lexicon:
    """A trie of stems, searched with Levenshtein automata."""

    def __init__(self, stems: Iterable[str], hints: Iterable[str] = ()) -> None:
        self.hints = frozenset(hints)
        self.root: dict = {}
        self.tails: dict = {}  # terms that may be misspelled, without their first letter
        self.longest = 0
        for stem in stems:
            node = self.root
            for letter in stem:
                node = node.setdefault(letter, {})
            node[""] = len(stem) >= EDIT_LETTERS  # a term ends here; whether it may be misspelled
            self.longest = max(self.longest, len(stem))
            if len(stem) >= EDIT_LETTERS:
                node = self.tails
                for letter in stem[1:]:
                    node = node.setdefault(letter, {})
                node[""] = True

    def find(self, word: str) -> int:
        """EXACT if the word begins with a stem, MISSPELLED if with one edit, HINT if it begins
        with a hint, else 0.
        """
        return self._stem(word) or (HINT if any(word[:n] in self.hints for n in STEM_LETTERS) else 0)

    def _stem(self, word: str) -> int:
        """What ``find`` says about stems.

        The automaton's states are bits: bit j says that the letters walked so far match
        the first j of the word, without an edit or with one.  After an edit of the
        first letter the rest has to be exact, which plain walks settle for all terms at once.
        """
        rest = word[1:]
        best = MISSPELLED if _begins(self.tails, word) or _begins(self.tails, rest) or _begins(self.root, rest) else 0
        first = self.root.get(word[:1])
        if first is None:
            return best
        word = word[:self.longest + 1]
        places: dict[str, int] = {}
        for i, letter in enumerate(word):
            places[letter] = places.get(letter, 0) | 1 << i
        full = (2 << len(word)) - 1
        walk = [(first, 2, 4)]
        while walk:
            node, right, edited = walk.pop()
            for letter, child in node.items():
                if letter == "":
                    if right:
                        return EXACT
                    if child:
                        best = MISSPELLED
                    continue
                same = places.get(letter, 0)
                next_right = (right & same) << 1
                next_edited = ((edited & same) << 1 | right | right << 1 | next_right << 1) & full
                if next_right or next_edited:
                    walk.append((child, next_right, next_edited))
        return best


class _Found(dict):
    """What the lexicon finds for each word of a text, remembered by word."""

    def __init__(self, lexicon: Lexicon) -> None:
        super().__init__()
        self._lexicon = lexicon

    def __missing__(self, word: str) -> int:
        found = self._lexicon.find(_bare(word))
        if len(self) < _TABLE_WORDS:
            self[word] = found
        return found


def _bare(word: str) -> str:
    """A word without the marks around it."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end]


def _quoting(word: str) -> int:
    """How much a word speaks for quotation; below zero if it addresses somebody."""
    bare = _bare(word)
    return ((word[0] in QUOTE_MARKS) + (word[-1] in QUOTE_MARKS)
            + 2 * (bare in QUOTING) - 2 * (bare in ADDRESSING))


def is_quoted(words: list[str], at: int) -> bool:
    """Whether the words around a finding report it rather than say it."""
    return sum(map(_quoting, words[max(0, at - CONTEXT):at + CONTEXT + 1])) > 0


def unquoted_words(text: str) -> set[str]:
    """The words that a text uses where ``is_quoted`` does not hold."""
    words = text.lower().split()
    sums = [0, *accumulate(map(_quoting, words))]
    return {_bare(word) for at, word in enumerate(words)
            if sums[min(len(words), at + CONTEXT + 1)] <= sums[max(0, at - CONTEXT)]}


def count_findings(text: str, found: dict[str, int]) -> list[float]:
    """Direct exact, misspelled and hinted findings, then the quoted ones."""
    words, counts = text.lower().split(), [0] * 6
    kinds = list(map(found.__getitem__, words))
    if any(kinds):
        for at, kind in enumerate(kinds):
            if kind:
                counts[kind - 1 + 3 * is_quoted(words, at)] += 1
    return [math.log1p(n) for n in counts]


class Model(NamedTuple):
    stems: list[str]
    hints: list[str]
    weights: np.ndarray  # of the findings, then the constant

    def scores(self, findings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(findings @ self.weights[:-1] + self.weights[-1], -500, 500)))


def fit_weights(findings: np.ndarray, toxic: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method.

    As far as the labels don't tell otherwise, a misspelled finding says as much as an exact one.
    """
    x = np.column_stack([findings, np.ones(len(findings))])
    exact, misspelled = [0, 3], [1, 4]
    x[:, exact] += x[:, misspelled]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - ridge * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    weights[misspelled] += weights[exact]
    return weights


def _stem_counts(sample: DataFrame) -> DataFrame:
    """Per stem: the toxic and other documents of the sample that use it unquoted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in in_slices(x.as_py() for x in batch["text"]):
                used: tuple[Counter, Counter] = Counter(), Counter()
                for text, toxic in zip(part, batch["toxic"].slice(first, len(part)).to_pylist()):
                    words = {word[:STEM_LETTERS[-1]] for word in unquoted_words(text)}
                    used[toxic].update({word[:n] for word in words for n in STEM_LETTERS if len(word) >= n})
                stems = list(used[0].keys() | used[1].keys())
                yield pa.record_batch({"stem": pa.array(stems, pa.string()),
                                       "clean": pa.array([used[0][s] for s in stems], pa.int64()),
                                       "toxic": pa.array([used[1][s] for s in stems], pa.int64())})

    return (sample.mapInArrow(count, "stem string, clean long, toxic long")
            .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def chance_log(toxic: int, n: int, share: float) -> float:
    """Bound on the log probability that ``toxic`` or more of n documents are toxic by chance."""
    found = toxic / n
    if found <= share:
        return 0.0
    other = (1 - found) * math.log((1 - found) / (1 - share)) if found < 1 else 0.0
    return -n * (found * math.log(found / share) + other)


def learn_stems(sample: DataFrame, toxic_share: float) -> tuple[list[str], list[str]]:
    """Telling stems and hints, without those that chance would explain.

    Chance is weighed against the number of stems that are used at least as often.  Of
    stems that begin alike, the shortest that qualifies stands for all, in the longest form
    that nearly all its documents use: long stems can be found when misspelled.
    """
    n = F.col("clean") + F.col("toxic")
    counts = _stem_counts(sample).withColumn("n", n).filter(F.col("n") >= LEAST_DOCS).persist()
    used = Counter({r["n"]: r["stems"] for r in counts.groupBy("n")
                    .agg(F.count(F.lit(1)).alias("stems")).collect()})  # at most a row per sampled document
    rows = (counts.filter((F.col("toxic") >= LEAST_DOCS) & (F.col("toxic") >= HINT_SHARE * F.col("n")))
            .orderBy(F.desc("toxic"), F.length("stem"), "stem").limit(MOST_TERMS).collect())
    counts.unpersist()
    tries = {n: math.log(sum(stems for docs, stems in used.items() if docs >= n)) for n in {r["n"] for r in rows}}
    begun: set[str] = set()
    chosen: tuple[set[str], set[str]] = set(), set()
    for stems, share in zip(chosen, (TELLING_SHARE, HINT_SHARE)):
        for row in sorted(rows, key=lambda r: len(r["stem"])):
            stem = row["stem"]
            if (row["toxic"] >= share * row["n"] and tries[row["n"]] + chance_log(row["toxic"], row["n"], toxic_share) < 0
                    and not any(stem[:i] in begun for i in STEM_LETTERS)):
                begun.add(stem)
                stems.add(max((r["stem"] for r in rows if r["stem"].startswith(stem)
                               and r["toxic"] >= SAME_USE * row["toxic"]), key=len))
    return sorted(chosen[0]), sorted(chosen[1])


def _findings(texts: DataFrame, stems: list[str], hints: list[str], keep: str) -> DataFrame:
    """``texts`` with the findings of each text in place of it; ``keep`` types the rest."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Found(Lexicon(stems, hints))
        for batch in batches:
            counts = [count_findings(text, found) for _, part in in_slices(x.as_py() for x in batch["text"])
                      for text in part]
            rest = batch.drop_columns(["text"])
            yield pa.record_batch([*rest.columns, pa.array(counts, pa.list_(pa.float64()))],
                                  [*rest.schema.names, "findings"])

    return texts.mapInArrow(find, f"{keep}, findings array<double>")


def train(docs: DataFrame, ratings: DataFrame, rows: int = TRAIN_ROWS) -> Model:
    """Learn from at most ``rows`` documents that ``ratings`` (doc_id, toxic 0 or 1) rates."""
    rated = (ratings.filter("toxic is not null and doc_id is not null")
             .select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(rows))
    sample = (docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(rated), "doc_id")
              .select("toxic", "text"))
    size, toxic = rated.agg(F.count("toxic"), F.sum("toxic")).first()
    nothing = Model([], [], np.array([0.0] * 6 + [-5.0]))
    if not toxic:
        return nothing
    stems, hints = learn_stems(sample, toxic / size)
    found = _findings(sample, stems, hints, "toxic int").limit(2 * rows).toArrow()
    if not found.num_rows:
        return nothing
    return Model(stems, hints, fit_weights(np.array(found["findings"].to_pylist()), found["toxic"].to_numpy()))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from a score of 0.5)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    findings = [F.get("findings", F.lit(i)) * F.lit(float(w)) for i, w in enumerate(model.weights[:-1])]
    score = 1 / (1 + F.exp(-(sum(findings[1:], findings[0]) + F.lit(float(model.weights[-1])))))
    return (_findings(texts, model.stems, model.hints, "doc_id long").select("doc_id", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def held_out() -> Column:
    """Whether a row is kept from training: a fifth, by checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each row of the documents table, learned without the held-out fifth."""
    docs = documents(spark, base_dir)
    model = train(docs, labels(spark, base_dir).filter(~held_out()))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
