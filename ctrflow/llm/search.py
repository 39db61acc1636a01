"""Exact top-k search by BM25 over an inverted index, with block-max pruning.

The index has one row per shard, a few thousand documents, with the documents and
counts of every term.  A query first adds up the terms that few documents hold.
Blocks of neighbouring documents whose best sum, with the most that the common terms
can add there, stays below the k-th best score so far are skipped; in the others the
common terms are added for many queries at once.

Shards are read in rounds, each about four times as large as all before it.  The k-th
best scores of one round are the thresholds of the next, so that every round returns a
few documents per query, however large the index is.  Frequencies and lengths are those
of all shards, so that the rounds' best documents merge into the exact result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.decontamination import words_of
from ctrflow.llm.memory import lean
from ctrflow.llm.storage import stored
from ctrflow.sources.tables import read_table

K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 4096
BLOCK_DOCUMENTS = 64
#: Terms in at least one of so many documents are common, up to a number that bounds a shard's memory.
COMMON_SHARE, COMMON_TERMS = 16, 512
#: Relative error allowed to sums in single precision; documents near a threshold are scored again in double precision.
ROUGH = 1e-4
#: Queries that are scored together.
BUNDLE = 256
#: Shards of the first round, about.
FIRST_SHARDS = 4
#: Query terms that are searched for in one pass over the index, about.
PASS_TERMS = 2_000_000

INDEX = "part int, ids array<bigint>, lengths binary, terms binary, starts binary, documents binary, counts binary"


def _term(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def _part(ids: list[int]) -> int:
    """0 for three quarters of all shards, 1 for three quarters of the others, and so on."""
    number = crc32(np.array(ids, np.int64).tobytes()) | 1 << 30
    return ((number & -number).bit_length() - 1) // 2


def build_index(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per shard; rows without an id or without words cannot be found."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SHARD_DOCUMENTS):
                part = batch.slice(first, SHARD_DOCUMENTS)
                counts = [Counter(words_of(t)) for t in part["text"].to_pylist()]
                vocabulary = {w: _term(w) for w in set().union(*counts)}
                terms = np.array([vocabulary[w] for c in counts for w in c], np.uint64)
                holders = np.repeat(np.arange(len(counts), dtype=np.uint16), [len(c) for c in counts])
                times = np.array([n for c in counts for n in c.values()], np.uint32)
                order = np.argsort(terms, kind="stable")
                found, starts = np.unique(terms[order], return_index=True)
                ids = part["id"].to_pylist()
                row = {"part": _part(ids), "ids": ids, "lengths": np.array([c.total() for c in counts], np.uint32).tobytes(),
                       "terms": found.tobytes(), "starts": starts.astype(np.uint32).tobytes(),
                       "documents": holders[order].tobytes(), "counts": times[order].tobytes()}
                yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("ids", pa.list_(pa.int64()))] + [
                    (c, pa.binary()) for c in ("lengths", "terms", "starts", "documents", "counts")]))
    texts = docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return stored(texts.mapInArrow(lean(index), INDEX), "search-index", partition_by=["part"])


class Asked:
    """The queries of one pass: their terms as positions in a vocabulary, with weights by rarity.

    The most frequent terms are common: every shard keeps their contributions as full rows.
    """

    def __init__(self, sets: list[np.ndarray], vocabulary: np.ndarray, frequency: np.ndarray, documents: int, mean_length: float):
        self.vocabulary, self.mean_length = vocabulary, mean_length
        self.weights = np.log(1 + (documents - frequency + 0.5) / (frequency + 0.5))
        most = np.argsort(-frequency, kind="stable")[:COMMON_TERMS]
        self.common = np.sort(most[frequency[most] * COMMON_SHARE >= documents])
        row = np.full(len(vocabulary), -1)
        row[self.common] = np.arange(len(self.common))
        places = [np.searchsorted(vocabulary, s) for s in sets]
        self.rare = [p[row[p] < 0] for p in places]
        self.rows = [row[p[row[p] >= 0]] for p in places]

    def holds(self, first: int, last: int) -> np.ndarray:
        """1 where a query from ``first`` to ``last`` holds a common term, else 0."""
        held = np.zeros((last - first, len(self.common)), np.float32)
        for query, rows in enumerate(self.rows[first:last]):
            held[query, rows] = 1
        return held


class Shard:
    """One index row, with the contributions of the asked terms and, for common ones, their maxima by block."""

    def __init__(self, row: dict, asked: Asked):
        read = lambda c, kind: np.frombuffer(row[c], kind)
        self.ids, terms = np.array(row["ids"], np.int64), read("terms", np.uint64)
        self.documents, counts = read("documents", np.uint16).astype(np.int64), read("counts", np.uint32).astype(np.float64)
        starts = np.append(read("starts", np.uint32), len(counts)).astype(np.int64)
        here, there = _shared(asked.vocabulary, terms)
        self.starts, self.ends = np.zeros((2, len(asked.vocabulary)), np.int64)
        self.starts[here], self.ends[here] = starts[there], starts[there + 1]
        weights = np.zeros(len(terms))
        weights[there] = asked.weights[here]
        norm = K1 * (1 - B + B * read("lengths", np.uint32) / asked.mean_length)
        self.parts = np.repeat(weights, np.diff(starts)) * counts * (K1 + 1) / (counts + norm[self.documents])
        blocks = -(-len(self.ids) // BLOCK_DOCUMENTS)
        self.common = np.zeros((len(asked.common), blocks * BLOCK_DOCUMENTS))
        postings, term = _ranges(self.starts[asked.common], self.ends[asked.common])
        self.common[term, self.documents[postings]] = self.parts[postings]
        self.rough = self.common.astype(np.float32)
        self.most = self.rough.reshape(len(asked.common), blocks, BLOCK_DOCUMENTS).max(2)
        self.asked = asked

    def best(self, first: int, last: int, k: int, reached: np.ndarray) -> Iterator[list[tuple[float, int]]]:
        """For the queries from ``first`` to ``last``, (score, id) of the k best documents that score at least ``reached``."""
        asked, size = self.asked, BLOCK_DOCUMENTS
        rare = np.array([self._rare(terms) for terms in asked.rare[first:last]])
        holds, common = asked.holds(first, last), np.zeros(rare.shape, np.float32)
        bounds = rare.reshape(len(rare), -1, size).max(2) + holds @ self.most
        reaching = bounds * (1 + ROUGH) >= reached[:, None]
        for block in np.flatnonzero(reaching.any(0)):
            some, here = np.flatnonzero(reaching[:, block]), slice(block * size, (block + 1) * size)
            common[some, here] = holds[some] @ self.rough[:, here]
        rough = rare + common
        for query in range(len(rare)):
            near = np.flatnonzero(rough[query] >= max(reached[query] * (1 - ROUGH), 1e-300))
            if len(near) > k:
                near = near[rough[query, near] >= np.partition(rough[query, near], -k)[-k] * (1 - ROUGH)]
            # added term by term, so that equal documents get equal scores
            exact = np.cumsum(np.vstack([rare[query, near], self.common[np.ix_(asked.rows[first + query], near)]]), 0)[-1]
            good = exact >= reached[query]
            yield sorted(zip(exact[good].tolist(), self.ids[near[good]].tolist()), key=lambda x: (-x[0], x[1]))[:k]

    def _rare(self, terms: np.ndarray) -> np.ndarray:
        postings, _ = _ranges(self.starts[terms], self.ends[terms])
        return np.bincount(self.documents[postings], self.parts[postings], self.common.shape[1])


def _shared(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the terms that both sorted arrays hold, in each of them."""
    place = np.searchsorted(vocabulary, terms)
    there = np.flatnonzero(place < len(vocabulary))
    there = there[vocabulary[place[there]] == terms[there]]
    return place[there], there


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and for each the number of its range."""
    sizes = ends - starts
    source = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(source)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), source


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` best documents of each query's whole text.

    Equal scores rank by id.  A query without words, or whose words are nowhere, has no
    rows; an empty table on either side gives none.  Rows that repeat a query's id share
    its ranks, and rows that repeat a document each take one.  Queries are read in passes
    of bounded size.
    """
    texts = queries.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.array(sorted(_term(w) for w in set(words_of(t))), np.uint64) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "terms"])

    asked = stored(texts.mapInArrow(terms, "id bigint, terms binary"), "queries")
    lengths = index.select(F.size("ids").cast("bigint").alias("n"), "lengths").mapInArrow(lambda batches: (pa.RecordBatch.from_arrays(
        [b["n"], pa.array([int(np.frombuffer(x.as_py(), np.uint32).sum()) for x in b["lengths"]], pa.int64())],
        ["n", "words"]) for b in batches), "n bigint, words bigint").agg(F.sum("n"), F.sum("words")).first()
    documents, words = lengths[0] or 0, lengths[1] or 0
    passes = int(asked.agg(F.sum(F.octet_length("terms"))).first()[0] or 0) // (8 * PASS_TERMS) + 1
    found = [part for n in range(passes) for part in _pass(
        index, asked.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == n), k, documents, max(words / max(documents, 1), 1))]
    return _best(found, k).select("query_id", "rank", "doc_id", "score")


def _best(found: list[DataFrame], k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _rounds(index: DataFrame) -> list[list[int]]:
    """The parts of the index that each round reads, smallest first."""
    rounds, shards = [[]], 0
    for part, n in sorted(index.groupBy("part").count().collect(), reverse=True):
        if shards >= FIRST_SHARDS:
            rounds.append([])
        rounds[-1].append(part)
        shards += n
    return rounds


def _pass(index: DataFrame, queries: DataFrame, k: int, documents: int, mean_length: float) -> list[DataFrame]:
    """For one bounded set of queries, documents of each round that hold the ``k`` best of all."""
    rows = queries.toArrow()
    ids, sets = rows["id"].to_pylist(), [np.frombuffer(t, np.uint64) for t in rows["terms"].to_pylist()]
    vocabulary = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for t, s, d in zip(*(batch[c].to_pylist() for c in ("terms", "starts", "documents"))):
                here, there = _shared(vocabulary, np.frombuffer(t, np.uint64))
                total[here] += np.diff(np.frombuffer(s, np.uint32).astype(np.int64), append=len(d) // 2)[there]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    counted = index.select("terms", "starts", "documents").mapInArrow(lean(held), "term bigint, n bigint").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(vocabulary))
    frequency[counted["term"].to_numpy()] = counted["n"].to_numpy()
    asked = Asked(sets, vocabulary, frequency, documents, mean_length)

    found, reached = [], np.zeros(len(ids))
    for parts in _rounds(index):
        if found:
            last = dict(_best(found, k).filter(F.col("rank") == k).select("query_id", "score").toPandas().itertuples(index=False))
            reached = np.array([last.get(query, 0.0) for query in ids])
        shards = index.filter(F.col("part").isin(parts))
        found.append(stored(shards.mapInArrow(_finder(asked, ids, k, reached), "query_id bigint, doc_id bigint, score double"), "found"))
    return found


def _finder(asked: Asked, ids: list[int], k: int, reached: np.ndarray):
    """A function over shards that returns their best documents for every query."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in ids]
        least = reached.copy()
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch.slice(row, 1).to_pylist()[0], asked)
                for first in range(0, len(ids), BUNDLE):
                    last = min(first + BUNDLE, len(ids))
                    for query, new in enumerate(shard.best(first, last, k, least[first:last]), first):
                        if new:
                            best[query] = sorted(best[query] + new, key=lambda x: (-x[0], x[1]))[:k]
                            if len(best[query]) == k:
                                least[query] = max(least[query], best[query][-1][0])
        flat = [(query, doc, score) for query, top in zip(ids, best) for score, doc in top]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in flat], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "doc_id", "score"])
    return lean(find)


def similar_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every fiftieth document, by id, the ten documents that match its whole text best."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return search(build_index(docs), docs.filter("doc_id % 50 = 0"), k)
