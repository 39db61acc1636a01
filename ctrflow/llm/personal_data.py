"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Spans of exact form are always reported.  Beyond them, generous generators propose
further spans: numbers with unusual separators, spelled-out addresses.  Boosted
trees judge them by format and context.  They learn from the exact spans, from these
rewritten in wider forms, and from what is certainly something else: numbers that
fail their check, and dates, amounts and plain numbers put in a phone number's place.
A proposal is added if its score exceeds the threshold at which hardly any of the
latter would pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.memory import lean
from ctrflow.llm.storage import stored
from ctrflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Examples used for training, about, if there are more.
SAMPLE_SPANS = 20_000
#: Share of the counterexamples that may pass the threshold.
FALSE_ALARMS = 0.001

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Generators of further spans, per kind.
SPELLED_AT = re.compile(r"[(\[] ?at ?[)\]]", re.I)
SPELLED_EMAIL = re.compile(r"[a-z0-9._%+-]{1,64} ?[(\[] ?at ?[)\]] ?(?:[a-z0-9-]{1,63}(?:\.| ?[(\[] ?dot ?[)\]] ?))+[a-z][a-z0-9-]{1,62}", re.I)
NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){6,24}(?![0-9A-Za-z])")
#: Words shortly before a number that tell what it is.
HINTS = {"email": ("mail", "contact", "write"), "ip": ("ip", "host", "server", "address"),
         "card": ("card", "visa", "credit", "iban", "account"), "phone": ("tel", "phone", "call", "mobile", "fax")}
CONTEXT = 24
YEAR = re.compile(r"(?:19|20)[0-9]{2}")
#: Invented spans that give every kind examples, whatever the documents hold.
KNOWN = "jane.doe@mail.example.com and 192.0.2.146 and 4111 1111 1111 1111 and +1 (555) 010-9999 and +44 20 7946 0958 end"

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, in linear time for any text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_address(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in re.findall("[0-9]+", text))


def exact_spans(text: str) -> list[Span]:
    """(kind, start, end) of all spans of exact form, by kind and start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text) if _is_address(m[0])]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if len(m[0]) >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def proposed_spans(text: str) -> list[Span]:
    """Overlapping spans that might be personal data; a number is proposed once for each kind it may be."""
    spans = [("email", *m.span()) for m in SPELLED_EMAIL.finditer(text)] if SPELLED_AT.search(text) else []
    for m in NUMBER.finditer(text):
        n = len(_digits(m[0]))
        spans += [("ip", *m.span())] * (m[0].count(".") == 3)
        spans += [("card", *m.span())] * (13 <= n <= 19)
        spans += [("phone", *m.span())] * (9 <= n <= 15)
    return spans


def passes_check(kind: str, text: str) -> bool:
    """Whether checksum and ranges allow ``text`` to be of the kind; e-mail and phone have none."""
    return _luhn(_digits(text)) if kind == "card" else kind != "ip" or _is_address(text)


def features_of(text: str, span: Span) -> list[float]:
    """Format, check and context of a span."""
    kind, start, end = span
    inside, before = text[start:end], text[max(0, start - CONTEXT): start].lower()
    groups = re.findall(r"[0-9]+", inside)
    return [float(x) for x in (
        KINDS.index(kind), passes_check(kind, inside), sum(bool(YEAR.fullmatch(g)) for g in groups),
        len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0, end - start, sum(map(len, groups)), len(groups), max(map(len, groups), default=0),
        min(map(len, groups), default=0), inside.startswith("+"), inside.count("("), inside.count("-"), inside.count(" "),
        inside.count("."), inside.count("/"), inside[0] == "0", any(h in before for h in HINTS[kind]),
        before[-1:].isspace() or not before, text[end: end + 1].isspace() or end == len(text), before[-2:-1] in ":=#")]


class SpanJudge:
    """Boosted trees as nested tuples, applied to many spans at once."""

    def __init__(self, trees: list[tuple[float, tuple]], threshold: float):
        self.trees, self.threshold = trees, threshold

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))

        def walk(node: tuple, rows: np.ndarray, weight: float) -> None:
            if len(node) == 1:
                total[rows] += weight * node[0]
            elif len(rows):
                left = features[rows, node[0]] <= node[1]
                walk(node[2], rows[left], weight)
                walk(node[3], rows[~left], weight)

        for weight, tree in self.trees:
            walk(tree, np.arange(len(features)), weight)
        return 1 / (1 + np.exp(-2 * total))


def _tree(node) -> tuple:
    if node.subtreeDepth() == 0:
        return (node.prediction(),)
    return node.split().featureIndex(), node.split().threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def rewritten(kind: str, exact: str) -> list[tuple[str, str, bool]]:
    """(word before, text, whether it is personal data) of what may stand in place of an exact span."""
    digits, groups = _digits(exact), re.findall("[0-9]+", exact)
    if kind == "email":
        name, domain = exact.split("@")
        return [("", f"{name}{at}{domain.replace('.', dot)}", True)
                for at, dot in ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), ("(at)", "."))]
    if kind == "ip":
        return [("", dot.join(g), real) for dot in (" . ", "(.)") for g, real in ((groups, True), ([*groups[:3], "256"], False))]
    if kind == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        others = [f"0.{digits}", f"{digits[0]}.{digits[1:]}", f"{digits[:2]}.{digits[2:8]} {digits[8:10]}.{digits[10:]}",
                  f"{int(digits):,}".replace(",", ".")]
        return [("", mark.join(re.findall("[0-9]{1,4}", d)), d is digits)
                for mark in (".", "/", " - ", "  ") for d in (digits, wrong)] + [("", o, False) for o in others]
    if len(groups) < 3:
        groups = [digits[:-7], digits[-7:-4], digits[-4:]]
    local = groups[1:] if sum(map(len, groups[1:])) >= 9 else groups
    forms = [exact[1:], "00" + exact[1:], f"({local[0]}) {'-'.join(local[1:])}", f"0{' '.join(local)}"]
    forms += [mark.join(g) for mark in " -./" for g in (groups, local)]
    year, month, day, hour = 1950 + int(digits[-2:]), 1 + int(digits[-3]), 10 + int(digits[-4]), 10 + int(digits[-5])
    others = [digits, digits[-10:], *(f"{int(digits):,}".replace(",", mark) for mark in " ."), f"{year}-{year + 1} {year + 2}",
              f"{year} {year + 1} {year + 2}", f"{year}/{year + 1}/{year + 2}", f"0.{digits}", f"{digits[-1]}.{digits}",
              f"{digits[-2:]}.{digits[-6:-2]} {digits[-4:-2]}.{digits[-7:-3]}", " ".join(re.findall("..", digits[-8:] + digits[-4:])),
              f"978-{digits[-1]}-{digits[-3:-1]}-{digits[-9:-3]}-{digits[0]}"]
    for mark in "-./":
        others += [f"{year}{mark}{month:02}{mark}{day} {hour}", f"{day}{mark}{month:02}{mark}{year} {hour}",
                   f"{day}{mark}{month:02}{mark}{year} - {day + 1}{mark}{month:02}"]
    return ([("", f, True) for f in forms] + [("phone ", f, True) for f in (digits, digits[-10:])]
            + [("", o, False) for o in others if 9 <= len(_digits(o)) <= 15])


def examples_of(text: str) -> list[tuple[int, int, float, list[float]]]:
    """(start, number, label, features) of all that is certainly personal data or certainly not."""
    exact, found = exact_spans(text), []
    places = {s[1:] for s in exact}
    for span in dict.fromkeys(exact + proposed_spans(text)):
        if span in exact or span[1:] in places or not passes_check(span[0], text[span[1]: span[2]]):
            found.append((span[1], KINDS.index(span[0]), float(span in exact), features_of(text, span)))
    for kind, start, end in exact:
        before, after = text[max(0, start - CONTEXT): start], text[end: end + 1]
        told = any(h in before.lower() for h in HINTS[kind])
        for number, (word, form, real) in enumerate(rewritten(kind, text[start:end]), len(KINDS)):
            if real or not told:
                place = len(before + word)
                found.append((start, number, float(real), features_of(before + word + form + after, (kind, place, place + len(form)))))
    return found


EXAMPLES = "document bigint, start bigint, number bigint, label double, features array<double>"


def train_span_judge(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> SpanJudge:
    """Fit on a fair sample of about ``SAMPLE_SPANS`` examples; all of them set the threshold."""
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(document, *e) for document, t in zip(batch["document"].to_pylist(), batch["text"])
                    for e in examples_of(t.as_py() or "")]
            columns = [list(c) for c in zip(*rows)] or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64(), pa.list_(pa.float64())])],
                [c.split()[0] for c in EXAMPLES.split(", ")])

    texts = docs.select(F.xxhash64(id_column, text).alias("document"), F.col(text).alias("text"))
    found = stored(texts.mapInArrow(lean(examples), EXAMPLES), "span-examples")
    share = min(1.0, SAMPLE_SPANS / max(1, found.count()))
    place = F.pmod(F.xxhash64("document", "start", "number"), F.lit(1_000_000))
    known = docs.sparkSession.createDataFrame([(0, *e) for e in examples_of(KNOWN)], EXAMPLES)
    sample = stored(found.filter(place < share * 1_000_000).unionByName(known), "span-sample")
    model = GBTClassifier(maxIter=20, maxDepth=5, seed=7).fit(sample.select("label", array_to_vector("features").alias("features")))
    judge = SpanJudge([(w, _tree(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees)], 1)

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(np.ceil(judge.scores(np.array(features.to_pylist())) * 10_000) / 10_000)

    counts = found.unionByName(known).filter("label = 0").groupBy(score("features").alias("score")).count().collect()
    allowed = FALSE_ALARMS * sum(r["count"] for r in counts)
    threshold = 1.0
    for row in sorted(counts, key=lambda r: -r["score"]):
        threshold, allowed = row["score"], allowed - row["count"]
        if allowed < 0:
            break
    return SpanJudge(judge.trees, max(0.5, threshold))


def all_spans(text: str, judge: SpanJudge | None) -> tuple[list[Span], list[Span]]:
    """The exact spans, and these with the accepted proposals that overlap none of them."""
    exact = exact_spans(text)
    free = [p for p in proposed_spans(text) if all(p[2] <= s or e <= p[1] for _, s, e in exact)] if judge else []
    added: list[Span] = []
    if free:
        scores = judge.scores(np.array([features_of(text, p) for p in free]))
        for score, span in sorted(zip(scores.tolist(), free), key=lambda x: (-x[0], x[1][1])):
            if score > judge.threshold and all(span[2] <= s or e <= span[1] for _, s, e in added):
                added.append(span)
    return exact, sorted(exact + added, key=lambda s: (KINDS.index(s[0]), s[1]))


SPANS = "array<struct<kind: string, start: int, end: int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_personal_data(docs: DataFrame, judge: SpanJudge | None, text: str = "text") -> DataFrame:
    """``docs`` with ``exact`` and ``spans``: kind, start and end (exclusive) in code points.  Null texts have none."""
    @F.arrow_udf(f"struct<exact: {SPANS}, spans: {SPANS}>")
    @lean
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for texts in batches:
            found = [all_spans(t.as_py() or "", judge) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([named(f[k]) for f in found], SPANS_ARROW) for k in (0, 1)],
                                             ["exact", "spans"])
    found = docs.withColumn("_found", find(F.col(text)))
    return found.withColumns({"exact": F.col("_found.exact"), "spans": F.col("_found.spans")}).drop("_found")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, s in zip(texts.to_pylist(), found.to_pylist()):
            pieces, end = [], 0
            for span in sorted(s or [], key=lambda x: (x["start"], -x["end"])):
                if span["start"] >= end:
                    pieces += [t[end: span["start"]], f"[{span['kind'].upper()}]"]
                end = max(end, span["end"])
            out.append(t if t is None else "".join(pieces) + t[end:])
        return pa.array(out, pa.string())
    return redact(text, spans)


def personal_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_span_judge(docs))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("exact"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
