"""Finding benchmark passages in a corpus with a Wu-Manber search over words.

A window is ten consecutive words of a benchmark item (all words of a shorter
item).  The search looks at a block of up to three words at the end of the
current position.  A shift table says how far it may move on: a block that is in
no window skips nearly a whole window.  Blocks that end a window lead to the
windows of that suffix, which are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.storage import stored
from ctrflow.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_WORDS = 3
#: Text of benchmark items searched for in one pass over a batch of documents.
PASS_BYTES = 16 << 20

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: What a pass knows of a document; spans are merged word ranges, as from, to, from, to and so on.
FOUND = "struct<n_words: bigint, n_hit: bigint, spans: array<bigint>, items: array<string>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.int64())),
                         ("items", pa.list_(pa.string()))])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WindowSearch:
    """Shift and suffix tables for windows of one length."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[int]], length: int):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block: end]
                self.shift[block] = min(self.shift.get(block, length), length - end)
            self.ending[window[-self.block:]].append((window, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """(position of the first word, items holding the window) of every occurrence."""
        shift, furthest, block, length = self.shift, self.furthest, self.block, self.length
        end, n = length, len(words)
        while end <= n:
            last = tuple(words[end - block: end])
            step = shift.get(last, furthest)
            if step:
                end += step
                continue
            found = tuple(words[end - length: end])
            for window, items in self.ending[last]:
                if window == found:
                    yield end - length, items
            end += 1


def window_searches(items: list[bytes], window: int) -> list[WindowSearch]:
    """One search per window length; items are known by their position in the list."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for number, text in enumerate(items):
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start: start + length])].add(number)
    return [WindowSearch(windows, length) for length, windows in by_length.items()]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any benchmark window) and ``items``.

    ``items`` lists the ids, as strings in string order, of the benchmark items with a
    window in the text.  Null texts have no words; items without an id are searched
    for and reported as ''.  Input columns of these names are replaced.  The
    benchmark is read in passes of bounded size, each over whole documents, so its
    size limits neither memory nor results.
    """
    items = stored(benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                                    F.coalesce(F.col(item_text), F.lit("")).cast("binary").alias("text")), "benchmark")
    passes = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    found = F.lit(None).cast(FOUND)
    docs = docs.withColumn("_words", F.coalesce(F.col(text), F.lit("")).cast("binary"))
    for number in range(passes):
        part = items if passes == 1 else items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number)
        docs = docs.withColumn("_found", _search(part.toArrow(), window)("_words", found))
        found = F.col("_found")
    return (docs.withColumns({"n_words": found["n_words"], "n_hit": found["n_hit"], "items": found["items"]})
            .drop("_words", "_found"))


def _search(items: pa.Table, window: int):
    """A function of (text, what earlier passes found) that adds what these items find."""
    ids, texts = items["id"].to_pylist(), items["text"].to_pylist()

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searches = window_searches(texts, window)
        for documents, before in batches:
            rows = []
            for text, earlier in zip(documents, before):
                words, earlier = words_of(text.as_py()), earlier.as_py() or {"spans": [], "items": []}
                spans, held = list(zip(earlier["spans"][::2], earlier["spans"][1::2])), set(earlier["items"])
                for one in searches:
                    for start, numbers in one.occurrences(words):
                        spans.append((start, start + one.length))
                        held.update(ids[n] for n in numbers)
                merged: list[int] = []
                for start, end in sorted(spans):
                    if merged and start <= merged[-1]:
                        merged[-1] = max(merged[-1], end)
                    else:
                        merged += [start, end]
                rows.append({"n_words": len(words), "n_hit": sum(merged[1::2]) - sum(merged[::2]),
                             "spans": merged, "items": sorted(held)})
            yield pa.array(rows, FOUND_ARROW)

    return search


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark, and which items leak."""
    found = find_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
