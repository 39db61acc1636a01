"""What each of several filters removes, for every order in which they can be applied.

A text fails a set of filters, its mask.  In an order, the first filter of the mask
removes it.  The orders that begin with given filters are neighbours in the alphabetical
list of all orders, so a mask is removed at a step over whole intervals of that list, whose
ends follow from the factorial digits (the Lehmer code) of an order's place.  Counts per
mask are added where intervals begin and taken off where they end; running sums then give
every order's figures.  Texts are read once, and what is joined and summed afterwards is
one row per part and mask.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.words import characters_of, words_of_text
from ctrflow.sources.tables import read_table

FILTERS = "ABCDE"
#: Failure conditions: few words, few distinct words (percent), many capitals (percent), symbols; E tells copies.
FEWEST_WORDS, LOWEST_DISTINCT, MOST_CAPITALS, SYMBOLS = 200, 50, 3, "[#$%&*|]"
COUNTED = ("n", "good", "toxic")


def place_of(order: str, filters: str = FILTERS) -> int:
    """Place of an order, or of the first order that begins so, in the alphabetical list of all orders."""
    left, place = sorted(filters), 0
    for letter in order:
        digit = left.index(letter)
        left.pop(digit)
        place += digit * factorial(len(left))
    return place


def interval_ends(filters: str = FILTERS) -> list[tuple[int, int, int, int]]:
    """(mask, step, place, sign): from ``place`` on, ``step`` removes (1) or no longer removes (-1) texts of ``mask``."""
    bit = {letter: 1 << i for i, letter in enumerate(filters)}
    ends = []
    for step in range(1, len(filters) + 1):
        for begin in permutations(filters, step):
            passed, last = sum(bit[f] for f in begin[:-1]), bit[begin[-1]]
            first = place_of("".join(begin), filters)
            for mask in range(1, 1 << len(filters)):
                if mask & last and not mask & passed:
                    ends += [(mask, step, first, 1), (mask, step, first + factorial(len(filters) - step), -1)]
    return ends


def text_mask(text: Column) -> Column:
    """The filters A to D that a text fails, as bits 1, 2, 4 and 8."""
    def mask(words: Column) -> Column:
        fails = (F.size(words) < FEWEST_WORDS, F.size(F.array_distinct(words)) * 100 < F.size(words) * LOWEST_DISTINCT,
                 characters_of(text, "A-Z") * 100 > F.length(text) * MOST_CAPITALS, text.rlike(SYMBOLS))
        return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    return F.element_at(F.transform(F.array(words_of_text(text)), mask), 1)


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): rows per language and set of failed filters.

    A row fails E if its text also belongs to a smaller id.  Rows without an id come after
    all others.  Copies are told by their id and digest together, so a text that a third of
    all rows share is spread like any other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_mask(text).alias("mask"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))
    firsts = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")).groupBy("digest").agg(F.min("doc_id").alias("first"))
    known = labels.filter(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    found = (rows.join(firsts.withColumnRenamed("digest", "content"),
                       F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("content")), "left")
             .join(known, F.col("doc_id") == F.col("labelled"), "left"))
    return found.groupBy("part", (F.col("mask") + F.when(F.col("content").isNull(), 16).otherwise(0)).alias("mask")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit_orders(masks: DataFrame) -> DataFrame:
    """One row per part, filter order and step, from rows (part, mask, n, good, toxic).

    kept: rows left after the step; removed: by it; redundant: rows that fail its filter but
    were removed before; unique_fails: rows that fail no other filter; good_lost and
    toxic_lost: removed rows with these labels; shapley: rows that the filter removes, added
    up over all orders.  No rows of ``masks`` give no result.
    """
    spark = masks.sparkSession
    orders = spark.createDataFrame(
        [(place, "".join(order), step, letter, 1 << FILTERS.index(letter)) for place, order in enumerate(permutations(FILTERS))
         for step, letter in enumerate(order, 1)], "place int, filter_order string, step int, filter string, bit int")
    ends = spark.createDataFrame(interval_ends(), "mask int, step int, place int, sign int")
    changes = masks.join(F.broadcast(ends), "mask").groupBy("part", "step", "place").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTED])
    bits = F.explode(F.array(*[F.lit(1 << i) for i in range(len(FILTERS))])).alias("bit")
    fails = masks.select("*", bits).groupBy("part", "bit").agg(
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) > 0, F.col("n")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("unique_fails"), F.sum("n").alias("total"))

    along = Window.partitionBy("part", "step").orderBy("place")
    steps = fails.join(F.broadcast(orders), "bit").join(changes, ["part", "step", "place"], "left")
    steps = steps.select("part", "filter_order", "step", "filter", "fails", "unique_fails", "total", *[
        F.coalesce(F.sum(c).over(along), F.lit(0)).alias(c) for c in COUNTED])
    so_far = F.sum("n").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - so_far).alias("kept"), F.col("n").alias("removed"),
        (F.col("fails") - F.col("n")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"), F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"))


def filter_orders_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes from the documents of every language, in all orders."""
    return audit_orders(count_masks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
