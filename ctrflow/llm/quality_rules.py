"""Quality rules learned from labelled documents, as ordered conditions on text statistics.

Rules are learned one after the other (sequential covering).  A rule grows by the
threshold on a statistic that best parts poor texts from good ones, until it covers no
good text or nothing helps; conditions that do not hold up on labelled texts set aside are
cut off again.  What a rule covers is taken out before the next is learned.

Every step reads counts per statistic and threshold, which Spark adds up over all
labelled texts.  The finished list is one conditional expression, and all of it runs on
DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.storage import stored
from ctrflow.llm.words import bound, characters_of, words_of_text
from ctrflow.sources.tables import read_table

WINDOW_WORDS = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Thresholds tried per statistic, conditions of a rule and rules of a list, at most.
THRESHOLDS = 64
MOST_CONDITIONS = 4
MOST_RULES = 16
#: A rule must cover so many poor texts, and be right for this share of the texts set aside.
FEWEST_COVERED = 5
LOWEST_PRECISION = 0.7

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Condition:
    """``statistic > threshold``, or ``<=`` where ``above`` is false."""
    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _repeated_words(words: Column) -> Column:
    """Words inside runs of ``WINDOW_WORDS`` words that the text holds more than once."""
    def in_repeats(ordered: Column) -> Column:
        """From (hash, place) pairs in order: equal neighbours repeat; overlapping runs count their words once."""
        same = lambda pair, other: F.coalesce(pair["hash"] == other["hash"], F.lit(False))
        places = F.sort_array(F.transform(
            F.filter(ordered, lambda p, i: same(p, F.get(ordered, i - 1)) | same(p, F.get(ordered, i + 1))), lambda p: p["place"]))
        following = lambda p: F.concat(F.slice(p, 2, F.greatest(F.size(p), F.lit(1))), F.array(F.element_at(p, -1) + WINDOW_WORDS))
        new_words = bound(places, lambda p: F.when(F.size(p) > 0, F.zip_with(p, following(p), lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))))
        return F.aggregate(F.coalesce(new_words, F.array().cast("array<int>")), F.lit(0), lambda total, n: total + n)

    def count(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(bound(pairs, in_repeats))

    run_at = lambda hashes: F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]))
    runs = bound(F.transform(words, lambda w: F.xxhash64(w)), run_at)
    return F.when(F.size(words) > WINDOW_WORDS, bound(runs, count)).otherwise(F.lit(0)).cast("bigint")


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of every row with the ``COUNTS`` of its whole text and further shares.

    A null text counts as empty; all its counts and shares are 0.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "id", "text", words_of_text(F.col("text")).alias("words"), lines.alias("lines"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    counted = split.select(
        "id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        characters_of(F.col("text"), "#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_distinct"),
        characters_of(F.col("text"), r"\p{Lu}").alias("n_capitals"), characters_of(F.col("text"), "0-9").alias("n_digits"))
    return counted.select(
        "id", *COUNTS, share(F.col("word_chars"), F.col("n_words")).alias("mean_word"),
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_share"),
        share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
        share(F.col("n_distinct"), F.col("n_words")).alias("distinct_share"),
        share(F.col("n_capitals"), F.col("word_chars")).alias("capital_share"),
        share(F.col("n_digits"), F.col("word_chars")).alias("digit_share"))


def fails_base_rules() -> Column:
    """Very short texts and those that mostly repeat themselves."""
    return (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)


def _covered(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.holds()
    return out


def _thresholds(labelled: DataFrame, statistics: list[str]) -> dict[str, list[float]]:
    """Up to ``THRESHOLDS`` distinct quantiles of each statistic, from all labelled texts."""
    shares = [(i + 0.5) / THRESHOLDS for i in range(THRESHOLDS)]
    found = labelled.agg(*[F.percentile_approx(F.col(s).cast("double"), shares, 10_000).alias(s) for s in statistics]).first()
    return {s: sorted(set(found[s] or ())) for s in statistics}


def _grown(left: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    """The rule whose conditions gain most, each chosen from counts over all texts that the former ones cover."""
    def place(statistic: str) -> Column:
        """How many of its thresholds the statistic is above."""
        lower = F.filter(F.array(*map(F.lit, thresholds[statistic])), lambda t: t < F.col(statistic))
        return F.struct(F.lit(statistic).alias("statistic"), F.size(lower).alias("place"))

    rule: Rule = ()
    places = [place(s) for s, values in thresholds.items() if values]
    while places and len(rule) < MOST_CONDITIONS:
        counts = (left.filter(_covered(rule)).select("poor", F.inline(F.array(*places)))
                  .groupBy("statistic", "place").agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect())
        table: dict[str, list[list[int]]] = {s: [[0, 0] for _ in range(len(v) + 1)] for s, v in thresholds.items()}
        for r in counts:
            table[r.statistic][r.place] = [r.poor, r.good]
        first = next(iter(table.values()))
        poor, good = sum(c[0] for c in first), sum(c[1] for c in first)
        best = (0.0, None)
        for statistic, cells in sorted(table.items()):
            below = [0, 0]
            for threshold, cell in zip(thresholds[statistic], cells):
                below = [below[0] + cell[0], below[1] + cell[1]]
                for above, (p, g) in ((False, below), (True, (poor - below[0], good - below[1]))):
                    if p >= FEWEST_COVERED:
                        gain = p * (math.log2(p / (p + g)) - math.log2(poor / (poor + good)))
                        best = max(best, (gain, Condition(statistic, above, threshold)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def _pruned(aside: DataFrame, rule: Rule) -> Rule:
    """The first conditions of ``rule`` that do best on texts set aside, or none if too few of these are poor."""
    heads = range(1, len(rule) + 1)
    found = aside.agg(*[F.count_if(F.col("poor") & _covered(rule[:n])).alias(f"poor{n}") for n in heads],
                      *[F.count_if(~F.col("poor") & _covered(rule[:n])).alias(f"good{n}") for n in heads]).first()
    worth = lambda n: (found[f"poor{n}"] - found[f"good{n}"]) / max(found[f"poor{n}"] + found[f"good{n}"], 1)
    best = max(heads, key=lambda n: (worth(n), -n))
    right = found[f"poor{best}"] >= LOWEST_PRECISION * max(found[f"poor{best}"] + found[f"good{best}"], 1)
    return rule[:best] if right else ()


def learn_rules(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id", quality: str = "quality") -> list[Rule]:
    """The rules that tell poor texts (quality 0) from good ones (quality 1), in order.

    All labelled texts that pass the base rules take part, a third of them for pruning
    only; null labels do not.  Without poor texts the list is empty.
    """
    known = labels.filter(F.col(quality).isNotNull()).select(F.col(id_column).alias("id"), (F.col(quality) == 0).alias("poor"))
    labelled = stored(statistics.filter(~fails_base_rules()).join(known, "id"), "labelled-statistics")
    thresholds = _thresholds(labelled, [c for c in statistics.columns if c != "id"])
    set_aside = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    rules: list[Rule] = []
    left = labelled
    while len(rules) < MOST_RULES:
        rule = _grown(left.filter(~set_aside), thresholds)
        rule = _pruned(left.filter(set_aside), rule) if rule else rule
        if not rule:
            break
        rules.append(rule)
        left = left.filter(~_covered(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a text stays: the first rule that covers it rejects it, else it is kept."""
    listed = F.when(fails_base_rules(), F.lit(False))
    for rule in rules:
        listed = listed.when(_covered(rule), F.lit(False))
    return listed.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, COUNTS, base_failed, kept) for every row of ``docs``.

    Rows that repeat an id are judged each by its own text, an empty table gives no rows,
    and other columns of ``docs`` are not read.
    """
    statistics = stored(text_statistics(docs, id_column, text), "text-statistics")
    rules = learn_rules(statistics, labels, id_column)
    return statistics.select(F.col("id").alias(id_column), *COUNTS, fails_base_rules().alias("base_failed"), verdict(rules).alias("kept"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the learned rules keep it."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
