"""Scoring texts for toxicity by weak supervision.

1. From a bounded sample of labelled texts, words and word beginnings that mark
   toxic texts are collected.  Each is a voter; so are a few patterns.
2. A generative model of the votes estimates how often each voter is right and how
   strongly voters repeat each other, and gives every sampled text the probability
   of being toxic.  The annotation itself is one more, fallible voter.
3. A linear classifier learns these probabilities from the words of the texts and
   scores all texts in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.memory import lean
from ctrflow.sources.tables import read_table

#: Labelled texts used for training at most, chosen by a hash of their id.
SAMPLE_TEXTS = 10_000
LEXICON_ENTRIES = 256
#: An entry must occur in so many toxic texts of the sample.
FEWEST_TEXTS = 3
PREFIX_BYTES = (4, 5, 6, 7)
THRESHOLD = 0.3
ANNOTATION_ACCURACY = 0.97
MAX_WORDS = 1_000_000

#: ASCII letters and all bytes of other characters belong to words.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
PATTERNS = ("several entries", "dense entries", "shouting", "no entry")


def held_out(id_column: str) -> Column:
    """A quarter of the documents, by the CRC-32 of their id, is never trained on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(LETTERS).split()


def entries_of(word: bytes) -> list[bytes]:
    """The word itself, marked by a final space, and its beginnings."""
    return [word + b" ", *(word[:n] for n in PREFIX_BYTES if len(word) >= n)]


class Lexicon(dict):
    """From a word to the numbers of the lexicon entries that it matches."""

    def __init__(self, entries: list[bytes]):
        super().__init__()
        self.numbers = {e: i for i, e in enumerate(entries)}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = tuple(self.numbers[e] for e in entries_of(word) if e in self.numbers)
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = found
        return found

    def matches(self, words: list[bytes]) -> set[int]:
        return set().union(*filter(None, map(self.__getitem__, set(words))))


@dataclass
class ToxicityModel:
    """Weights of a linear classifier over lexicon entries."""
    entries: list[bytes]
    weights: np.ndarray
    intercept: float


def votes_of(text: str | None, lexicon: Lexicon) -> np.ndarray:
    """One vote per lexicon entry and pattern: 1 where it applies to the text."""
    words = words_of(text)
    found = lexicon.matches(words)
    votes = np.zeros(len(lexicon.numbers) + len(PATTERNS), np.float32)
    votes[list(found)] = 1
    hits = sum(1 for w in words if lexicon[w])
    letters = (text or "")[:].upper() == (text or "") and "!" in (text or "")
    votes[-len(PATTERNS):] = len(found) > 1 and hits > 1, hits * 100 > len(words), letters, not found
    return votes


def label_probabilities(votes: np.ndarray, annotated: np.ndarray, rounds: int = 10) -> np.ndarray:
    """P(toxic) of each text from its votes and annotation, by expectation maximisation.

    Votes are independent given the label but for what the estimated correlations
    show: a voter that repeats others counts for its share only.
    """
    certain = np.log(ANNOTATION_ACCURACY / (1 - ANNOTATION_ACCURACY)) * np.where(annotated, 1, -1)
    toxic = np.where(annotated, ANNOTATION_ACCURACY, 1 - ANNOTATION_ACCURACY)
    for _ in range(rounds):
        rates, residual = [], np.zeros_like(votes)
        for weight in (toxic, 1 - toxic):
            rate = (weight @ votes + 0.5) / (weight.sum() + 1)
            rates.append(rate)
            residual += np.sqrt(weight)[:, None] * (votes - rate)
        spread = np.sqrt((residual ** 2).sum(0)) + 1e-6
        correlation = (residual.T @ residual) / np.outer(spread, spread)
        share = 1 / np.clip(correlation, 0, 1).sum(0).clip(1)
        prior = np.log(toxic.sum() + 1) - np.log((1 - toxic).sum() + 1)
        evidence = (votes * np.log(rates[0] / rates[1]) + (1 - votes) * np.log((1 - rates[0]) / (1 - rates[1]))) @ share
        toxic = 1 / (1 + np.exp(-np.clip(prior + evidence + certain, -30, 30)))
    return toxic


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float64)
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge
        w += np.linalg.solve(curvature, x.T @ (target - p) - ridge @ w)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit on at most ``SAMPLE_TEXTS`` labelled texts outside the held-out part.

    Null labels are left out.  Without any toxic example every score will be 0.
    """
    sample = (labels.filter(F.col("toxic").isNotNull() & ~held_out(id_column))
              .select(F.col(id_column).alias("id"), (F.col("toxic") == 1).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, document in zip(batch["toxic"], batch["text"]):
                found = list({e for word in set(words_of(document.as_py())) for e in entries_of(word)})
                yield pa.RecordBatch.from_arrays([pa.array([toxic.as_py()] * len(found), pa.bool_()),
                                                  pa.array(found, pa.binary())], ["toxic", "entry"])

    size = sample.agg(F.count("*"), F.count_if("toxic")).first()
    clean = max(size[0] - size[1], 1)
    odds = F.log((F.col("yes") + 0.5) / (size[1] + 1)) - F.log((F.col("no") + 0.5) / (clean + 1))
    lexicon = [bytes(r.entry) for r in (
        texts.select("toxic", "text").mapInArrow(lean(entries), "toxic boolean, entry binary").groupBy("entry")
        .agg(F.count_if("toxic").alias("yes"), F.count_if(~F.col("toxic")).alias("no"))
        .filter((F.col("yes") >= FEWEST_TEXTS) & (odds > 1.5))
        .orderBy((F.col("yes") * odds).desc(), "entry").limit(LEXICON_ENTRIES).collect())]
    if not lexicon:
        return ToxicityModel([], np.zeros(0), -np.inf)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lexicon(lexicon)
        for batch in batches:
            votes = [votes_of(t.as_py(), known).astype(np.uint8).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(votes, pa.binary())], ["toxic", "votes"])

    rows = texts.select("toxic", "text").mapInArrow(lean(vote), "toxic boolean, votes binary").toArrow()
    votes = np.frombuffer(b"".join(rows["votes"].to_pylist()), np.uint8).reshape(rows.num_rows, -1).astype(np.float32)
    probable = label_probabilities(votes, rows["toxic"].to_numpy())
    return ToxicityModel(lexicon, *fit_linear(votes[:, : len(lexicon)], probable))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, 0 to 1, of each whole text; null texts score as empty ones."""
    @F.arrow_udf("double")
    @lean
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(model.entries)
        for texts in batches:
            sums = [model.intercept + model.weights[list(lexicon.matches(words_of(t.as_py())))].sum() for t in texts]
            yield pa.array(np.exp(-np.logaddexp(0, -np.array(sums, np.float64))), pa.float64())
    return docs.withColumn("score", score(F.col(text)))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
