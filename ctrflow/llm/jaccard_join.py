"""Exact Jaccard self-join of word-shingle sets, as connected groups of near copies.

1. Texts with equal sets form a class; only one text of each goes on.
2. Shingles are exchanged by hash range to count the classes that hold each.  A set
   can only have a partner if enough of its shingles occur elsewhere.
3. With shingles ordered from rare to common, two similar sets share a shingle in
   their prefixes.  Each set may lengthen its prefix by l - 1 shingles and then asks
   for l shared ones; l is chosen by the estimated number of candidates.
4. Sets that share prefix shingles are first compared with one leader per shingle.
   What the leaders have joined needs no more comparisons; all other candidates meet
   in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.components import connected_components
from ctrflow.llm.memory import lean, lean_groups
from ctrflow.llm.shingles import shingle_sets
from ctrflow.llm.storage import stored
from ctrflow.sources.tables import read_table

#: Text exchanged together, and shingles that one group of the exchange holds, about.
BUNDLE_BYTES = 8 << 20
RANGE_SHINGLES = 1_000_000
MOST_MATCHES = 8
LEADER_ROUNDS = 1
#: Sets on either side of a group of comparisons.
CELL_SETS = 512
#: Cost of comparing one candidate, in entries of a shingle's list.
COMPARISON_COST = 20

EXCHANGE = "bundle bigint, range int, shingles binary, texts binary, counts binary, ids array<bigint>, sizes array<bigint>"
EXCHANGE_ARROW = pa.schema([("bundle", pa.int64()), ("range", pa.int32()), ("shingles", pa.binary()), ("texts", pa.binary()),
                            ("counts", pa.binary()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))])


def needed_overlap(n: np.ndarray | int, percent: int):
    """Fewest shingles that a set of ``n`` shares with any set similar to it."""
    return -(-n * percent // 100)


def _digest(shingles: np.ndarray) -> bytes | None:
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def shingle_classes(texts: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, content) per text; equal ``content`` means equal shingle sets, null an empty one."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _digest(s)) for s in shingle_sets(batch["text"].to_pylist(), width)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([n for n, _ in sets], pa.int64()),
                                              pa.array([d for _, d in sets], pa.binary())], ["id", "n_shingles", "content"])
    return texts.mapInArrow(lean(describe), "id bigint, n_shingles bigint, content binary")


def _exchanged(texts: DataFrame, width: int, ranges: int) -> DataFrame:
    """Each bundle of texts as lists of (shingle, text) by hash range, and one row that names its texts."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, data = batch["id"].to_pylist(), batch["text"].to_pylist()
            ends = np.cumsum([len(t) for t in data])
            cuts = np.searchsorted(ends, np.arange(0, ends[-1] + 1 if len(ends) else 0, BUNDLE_BYTES), "right")
            for begin, end in zip(cuts, [*cuts[1:], len(data)]):
                if begin < end:
                    yield bundle(number, ids[begin:end], data[begin:end])
                    number += 1

    def bundle(number: int, ids: list, data: list[bytes]) -> pa.RecordBatch:
        first: dict[bytes, tuple[int, np.ndarray]] = {}  # copies inside a bundle go once, by the smallest id
        for key, shingles in zip(ids, shingle_sets(data, width)):
            content = _digest(shingles)
            if key is not None and content and (content not in first or key < first[content][0]):
                first[content] = key, shingles
        names, sets = [k for k, _ in first.values()], [s for _, s in first.values()]
        sizes = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
        texts = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
        place = ((shingles >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        order = np.argsort(place, kind="stable")
        shingles, texts = shingles[order], texts[order]
        bounds = np.searchsorted(place[order], np.arange(ranges + 1))
        rows = [{"bundle": number, "range": 0, "ids": names, "sizes": sizes.tolist()}]
        rows += [{"bundle": number, "range": r, "shingles": _six_bytes(shingles[a:b]), "texts": texts[a:b].tobytes()}
                 for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
        return pa.RecordBatch.from_pylist(rows, EXCHANGE_ARROW)

    return texts.mapInArrow(lean(split), EXCHANGE)


def _six_bytes(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, which tell the shingles of two texts apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _from_six_bytes(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel() >> np.uint64(16)


def _shared_only(group: pa.Table) -> pa.Table:
    """Of one hash range, the shingles that several texts hold, with their counts, per bundle."""
    names = group.filter(pc.is_valid(group["ids"]))
    lists = group.filter(pc.is_null(group["ids"]))
    rows = []
    if lists.num_rows:
        parts = [_from_six_bytes(s) for s in lists["shingles"].to_pylist()]
        ends = np.cumsum([len(p) for p in parts])
        _, inverse, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        counts = counts[inverse].astype(np.uint32)
        for bundle, shingles, texts, count in zip(lists["bundle"].to_pylist(), parts, lists["texts"].to_pylist(),
                                                  np.split(counts, ends[:-1])):
            kept = count > 1
            if kept.any():
                rows.append({"bundle": bundle, "shingles": shingles[kept].tobytes(), "counts": count[kept].tobytes(),
                             "texts": np.frombuffer(texts, np.uint32)[kept].tobytes()})
    return pa.concat_tables([names, pa.Table.from_pylist(rows, EXCHANGE_ARROW)])


def _possible_partners(percent: int):
    def select(group: pa.Table) -> pa.Table:
        """Of one bundle, the texts with enough shared shingles, these ordered from rare to common."""
        rows, names = group.to_pylist(), {}
        lists = [r for r in rows if r["ids"] is None]
        for r in rows:
            if r["ids"] is not None:
                names = r
        join = lambda column, kind: np.frombuffer(b"".join(r[column] for r in lists), kind)
        texts, shingles, counts = join("texts", np.uint32), join("shingles", np.uint64), join("counts", np.uint32)
        order = np.lexsort((shingles, counts, texts))
        texts, shingles, counts = texts[order], shingles[order], counts[order]
        bounds = np.searchsorted(texts, np.arange(len(names["ids"]) + 1))
        out = [{"id": key, "n": n, "shingles": shingles[a:b].tobytes(), "counts": counts[a:b].tobytes()}
               for key, n, a, b in zip(names["ids"], names["sizes"], bounds[:-1], bounds[1:])
               if b > a and b - a >= needed_overlap(n, percent)]
        return pa.Table.from_pylist(out, pa.schema([("id", pa.int64()), ("n", pa.int64()), ("shingles", pa.binary()),
                                                    ("counts", pa.binary())]))
    return select


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, id, n, matches): each set's prefix and how many shared shingles it asks for."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for key, n, shingles, counts in zip(*(batch[c].to_pylist() for c in ("id", "n", "shingles", "counts"))):
                shingles, counts = np.frombuffer(shingles, np.int64), np.frombuffer(counts, np.uint32)
                shortest = n - needed_overlap(n, percent) + 1 - (n - len(shingles))  # shingles held by one text come first
                matches = np.arange(1, min(MOST_MATCHES, len(shingles) - shortest + 1) + 1)
                entries = np.cumsum(counts, dtype=np.float64)[shortest - 2 + matches]
                best = int(matches[np.argmin(entries * (1 + COMPARISON_COST / matches ** 2))])
                prefix = shingles[: shortest - 1 + best]
                for column, value in zip(columns, (prefix, np.full(len(prefix), key), np.full(len(prefix), n),
                                                   np.full(len(prefix), best))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*c, np.empty(0, np.int64)])) for c in columns],
                                             ["shingle", "id", "n", "matches"])
    return sets.mapInArrow(lean(select), "shingle bigint, id bigint, n bigint, matches bigint")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    @F.arrow_udf("bigint")
    def common(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(np.frombuffer(x.as_py(), np.int64), np.frombuffer(y.as_py(), np.int64), True))
                         for x, y in zip(one, other)], pa.int64())
    side = lambda name: sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"s_{name}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    both = both.select("a", "b", "n_a", "n_b", common("s_a", "s_b").alias("common"))
    return both.filter(F.col("common") * 100 >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _sizes_fit(n: Column, m: Column, percent: int) -> Column:
    return F.least(n, m) * 100 >= percent * F.greatest(n, m)


def _merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` with the parts joined that similar pairs (a, b) of ids connect."""
    parts = placed.select("id", "part").distinct()
    side = lambda name: parts.select(F.col("id").alias(name), F.col("part").alias(f"part_{name}"))
    between = links.join(side("a"), "a").join(side("b"), "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    joined = connected_components(between)
    return (placed.join(joined, placed["part"] == joined["node"], "left")
            .select("shingle", "id", "n", "matches", F.coalesce("component", "part").alias("part")))


def _join_leaders(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The prefixes with ``part``, the smallest id of those that comparisons with leaders have joined.

    In each round, every shingle's leader is the holder that comes first in a new random
    order, and each set is compared with the leader it shares most with, unless they are
    joined already.  Most of a large group of near copies is joined by so few comparisons.
    """
    placed = prefixes.withColumn("part", F.col("id"))
    for number in range(LEADER_ROUNDS):
        order = F.struct(F.xxhash64("id", F.lit(number)), "id", "n", "part")
        leaders = placed.groupBy("shingle").agg(F.min(order).alias("leader"), F.min("part").alias("low"), F.max("part").alias("high"))
        led = (placed.join(leaders.filter("low < high").select("shingle", "leader"), "shingle").filter("part <> leader.part")
               .filter(_sizes_fit(F.col("n"), F.col("leader.n"), percent))
               .groupBy(F.col("id").alias("a"), F.col("leader.id").alias("b")).count()
               .groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b")))
        placed = stored(_merged(placed, stored(_similar(led, sets, percent), "similar-pairs")), "placed-prefixes")
    return placed


def _compare_rest(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different parts, from all pairs that share a prefix shingle.

    Sets connected by shingles of several parts form a cluster.  All sets of a cluster
    meet those outside its largest part, in cells of bounded size, which return only
    the links that join something new.
    """
    shared = placed.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min("id").alias("first"))
    touching = placed.join(shared.filter("low < high").select("shingle", "first"), "shingle")
    clusters = connected_components(touching.select(F.col("id").alias("a"), F.col("first").alias("b")))
    members = stored(placed.groupBy("id", "part", "matches").agg(F.count("*").alias("prefix"))
                     .join(clusters.withColumnRenamed("component", "cluster"), F.col("id") == F.col("node")).drop("node"), "clusters")
    sizes = members.groupBy("cluster", "part").count().groupBy("cluster").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "part")).alias("largest"))
    blocks = lambda n: F.ceil(n / CELL_SETS).cast("bigint")
    whole = (members.join(sizes, "cluster").join(sets, "id")
             .withColumns({"rows": blocks(F.col("size")), "columns": blocks(F.col("size") - F.col("largest.count"))}))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    fields = ["cluster", "id", "part", "n", "matches", "prefix", "shingles"]
    cells = (whole.select(*fields, own("rows").alias("row"), every("columns").alias("column"), F.lit(False).alias("outside"))
             .unionByName(whole.filter("part <> largest.part").select(
                 *fields, every("rows").alias("row"), own("columns").alias("column"), F.lit(True).alias("outside"))))
    return cells.groupBy("cluster", "row", "column").applyInArrow(lean_groups(_cell(percent)), "a bigint, b bigint")


def _cell(percent: int):
    def compare(cell: pa.Table) -> pa.Table:
        """Compare the sets outside the largest part with all others of the cell that share enough of their prefixes."""
        sides = []
        for outside in (False, True):
            side = cell.filter(pc.equal(cell["outside"], outside))
            columns = {c: side[c].to_numpy() for c in ("id", "part", "n", "matches", "prefix")}
            sides.append((columns, [np.frombuffer(s, np.int64) for s in side["shingles"].to_pylist()]))
        (rows, row_sets), (others, other_sets) = sides
        links, parts = [], {int(p): int(p) for p in np.concatenate([rows["part"], others["part"]])}

        def part(x: int) -> int:
            while parts[x] != x:
                parts[x] = x = parts[parts[x]]
            return x

        if row_sets and other_sets:
            prefixes = np.concatenate([s[:k] for s, k in zip(row_sets, rows["prefix"])])
            holder = np.repeat(np.arange(len(row_sets)), rows["prefix"])
            order = np.argsort(prefixes, kind="stable")
            prefixes, holder = prefixes[order], holder[order]
            for i, shingles in enumerate(other_sets):
                wanted = shingles[: others["prefix"][i]]
                low, high = np.searchsorted(prefixes, wanted), np.searchsorted(prefixes, wanted, "right")
                found = np.concatenate([holder[a:b] for a, b in zip(low, high) if a < b] or [holder[:0]])
                shared, n = np.bincount(found, minlength=len(row_sets)), others["n"][i]
                fit = np.minimum(rows["n"], n) * 100 >= percent * np.maximum(rows["n"], n)
                for j in np.flatnonzero(fit & (shared > 0) & (shared >= np.minimum(rows["matches"], others["matches"][i]))):
                    a, b = part(int(rows["part"][j])), part(int(others["part"][i]))
                    if a != b:
                        common = len(np.intersect1d(row_sets[j], shingles, True))
                        if common * 100 >= percent * (n + rows["n"][j] - common):
                            parts[max(a, b)] = min(a, b)
                            links.append((int(rows["id"][j]), int(others["id"][i])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return compare


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per row: groups of texts linked by Jaccard similarity.

    ``component_id`` is the smallest id that links reach.  Null and empty texts have no
    shingles and stay alone, as do rows without an id, whose component is null.  Rows
    that repeat an id share one component.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    classes = stored(shingle_classes(texts, width), "shingle-classes")
    firsts = classes.filter("content is not null and id is not null").groupBy("content").agg(F.min("id").alias("first"))
    ranges = int(classes.agg(F.sum("n_shingles")).first()[0] or 0) // RANGE_SHINGLES + 1

    sets = (_exchanged(texts, width, ranges).groupBy("range").applyInArrow(lean_groups(_shared_only), EXCHANGE)
            .groupBy("bundle").applyInArrow(lean_groups(_possible_partners(percent)), "id bigint, n bigint, shingles binary, counts binary"))
    sets = stored(sets.join(firsts.select(F.col("first").alias("id")).distinct(), "id", "left_semi"), "shingle-sets")
    prefixes = stored(_prefixes(sets, percent), "shingle-prefixes")

    placed = _join_leaders(prefixes, sets, percent)
    groups = (_merged(placed, _compare_rest(placed, sets, percent))
              .select(F.col("id").alias("node"), F.col("part").alias("component")).distinct())

    named = firsts.join(groups, firsts["first"] == groups["node"], "left").select(
        F.col("content").alias("_content"), F.coalesce("component", "first").alias("component"))
    return classes.join(named, classes["content"] == named["_content"], "left").select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
