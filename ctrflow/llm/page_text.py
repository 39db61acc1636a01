"""The main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of tags and texts.  Streams of one host are aligned one after
the other into a wrapper, a regular expression without alternatives: an element
that some pages lack becomes optional, one that recurs becomes repeated, and every
place of text becomes a slot.  Elements are aligned by their path of tags and
classes, so a wrapper is a list of slots; partial wrappers of different tasks merge
by grouping, and a host with very many pages is no single task's work.

Slots of menus, adverts and the like are told by their elements' names.  Where a page
marks no article, its part with most unlinked text is taken; slots whose text never
changes on the host do not count in that choice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.storage import stored
from ctrflow.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|textarea|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?][^>]*+>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[a-z]+")
DIGITS = re.compile(r"[0-9]+")
CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")

INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same name.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())

#: Elements, and words in class, id and role, of what is not the article.
ASIDE_TAGS = frozenset("nav footer aside form button select option dialog menu head".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion menu nav navbar "
                        "navigation breadcrumb breadcrumbs footer contentinfo sidebar complementary widget related "
                        "recommended share sharing social cookie cookies consent gdpr notice popup modal dialog newsletter "
                        "subscribe subscription comment comments disqus reply replies respond login search toolbar "
                        "pagination pager".split())
HEADER = frozenset(("header", "masthead", "banner"))
ARTICLE, MAIN = "article", "main"
#: These hold the whole page, whatever their names say of it.
WHOLE_PAGE = frozenset(("html", "body"))
#: A name that begins so tells what an element has or lacks, not what it is.
ABOUT = frozenset("has no with without".split())

#: A slot whose text is the same on so many pages of different content, or more, is part of the template.
CONSTANT_PAGES = 5

SLOTS = ("host string, template string, path string, pages bigint, times bigint, chars bigint, linked bigint, "
         "first bigint, last bigint, contents array<bigint>")


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1)), F.lit(""))


def _element(tag: str, attributes: str, inside: str) -> str:
    """The path step of an element; a leading '-' marks what is not the article."""
    words, telling = [], set()
    if attributes:
        for names in NAMES.findall(attributes):
            for name in "".join(names).split():
                parts = WORDS.findall(CAPITAL.sub(" ", name).lower())
                words += parts
                if parts and parts[0] not in ABOUT:
                    telling.update(parts)
    outside = f"/{ARTICLE}" not in inside and f"/{MAIN}" not in inside
    aside = tag not in WHOLE_PAGE and (tag in ASIDE_TAGS or not ASIDE_WORDS.isdisjoint(telling) or (
        outside and (tag in HEADER or not HEADER.isdisjoint(telling))))
    return f"/{'-' * aside}{'.'.join([tag, *words])}"


def texts_of(html: str, steps: dict[tuple[str, str, str], str]) -> Iterator[tuple[str, str, bool]]:
    """(path, text, linked) of a page in order; text between blocks is a single space with an empty path."""
    path, opened, link, end = "", [], 0, 0
    for token in TOKEN.finditer(html):
        if token.start() > end:
            yield path or "/", html[end: token.start()], link > 0
        end = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            link = 0 if token[2] else 1
        if tag in INLINE:
            continue
        yield "", " ", False
        if tag in VOID:
            continue
        if token[2] or (tag in SELF_ENDING and opened and opened[-1][0] == tag):
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth][0] == tag:
                    path = opened[depth][1]
                    del opened[depth:]
                    link = 0
                    break
        if not token[2]:
            key = tag, token[4], path
            if key not in steps:
                if len(steps) > 100_000:
                    steps.clear()
                steps[key] = path + _element(*key)
            opened.append((tag, path))
            path = steps[key]
    if end < len(html):
        yield path or "/", html[end:], link > 0


def template_of(paths: set[str]) -> str:
    """What marks the article on a page: an article element, a main element, or nothing."""
    good = [p for p in paths if "/-" not in p]
    return next((name for name in (ARTICLE, MAIN) if any(f"/{name}" in p for p in good)), "")


def _content(parts: list[tuple[str, str, bool]]) -> int:
    """A hash that copies of a page share, also where a date or a counter differs."""
    return crc32(DIGITS.sub("", "".join(t for p, t, _ in parts if p and "/-" not in p)).encode("utf-8", "replace"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, template, constant, wrapper) from rows (host, html).

    ``wrapper`` lists the slots with '?' for optional, '+' for repeated and '*' for
    both; ``constant`` has the paths of those whose text never changes, on pages that
    mark no article.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps: dict = {}
        for batch in batches:
            wrappers: dict[tuple[str, str, str], list[int]] = {}
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                slots: dict[str, list] = {}
                parts = list(texts_of(html or "", steps))
                for path, text, linked in parts:
                    if path and (size := len(text.strip())):
                        slot = slots.setdefault(path, [0, 0, 0, 0])
                        slot[0] += 1
                        slot[1] += size
                        slot[2] += size * linked
                        slot[3] = crc32(text.encode("utf-8", "replace"), slot[3])
                template = template_of(slots.keys())
                content = set() if template else {_content(parts)}
                for path, (times, chars, links, text) in [("", (1, 0, 0, 0)), *slots.items()]:
                    seen = wrappers.setdefault((host, template, path), [0, 0, 0, 0, text, text, set()])
                    seen[:] = (seen[0] + 1, max(seen[1], times), seen[2] + chars, seen[3] + links,
                               min(seen[4], text), max(seen[5], text),
                               seen[6] if len(seen[6]) >= CONSTANT_PAGES else seen[6] | content)
            columns = [list(c) for c in zip(*((*k, *v) for k, v in wrappers.items()))] or [[]] * 10
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns[:3]]
                                             + [pa.array(c, pa.int64()) for c in columns[3:9]]
                                             + [pa.array(map(sorted, columns[9]), pa.list_(pa.int64()))],
                                             [s.split()[0] for s in SLOTS.split(", ")])

    slots = stored(pages.select("host", "html").mapInArrow(align, SLOTS).groupBy("host", "template", "path").agg(
        F.sum("pages").alias("pages"), F.max("times").alias("times"), F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.array_distinct(F.flatten(F.collect_set("contents"))).alias("contents")), "page-slots")
    total = slots.filter("path = ''").select("host", "template", F.col("pages").alias("total"))
    constant = (F.col("first") == F.col("last")) & (F.size("contents") >= CONSTANT_PAGES)
    optional, repeated = F.col("pages") < F.col("total"), F.col("times") > 1
    sign = F.when(optional & repeated, "*").when(optional, "?").when(repeated, "+").otherwise("")
    return (slots.filter("path <> ''").join(total, ["host", "template"]).groupBy("host", "template").agg(
        F.sort_array(F.collect_list(F.when(constant, F.col("path")))).alias("constant"),
        F.sort_array(F.collect_list(F.concat("path", sign))).alias("wrapper")))


def main_slots(parts: list[tuple[str, str, bool]], constant: set[str]) -> set[str]:
    """The paths of a page's main text: its article or main element, or else the part with most unlinked text."""
    sizes: dict[str, int] = {}
    for path, text, linked in parts:
        if path and (size := len(text.strip())):
            sizes[path] = sizes.get(path, 0) + size * (not linked)
    good = {p for p in sizes if "/-" not in p}
    if template := template_of(good):
        return {p for p in good if f"/{template}" in p}
    totals: dict[str, int] = {}
    for path in good - constant or good:
        parent = path.rpartition("/")[0]
        totals[parent] = totals.get(parent, 0) + sizes[path]
    best = max(totals, key=lambda p: (totals[p], p), default="")
    while best and (around := best.rpartition("/")[0]) in totals:  # a part of a larger text
        best = around
    return {p for p in good if f"{p}/".startswith(f"{best}/")}


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the article's blocks in page order, joined by single spaces.

    A null page counts as empty and gives an empty text; pages without a host are
    wrapped together.  Character references are decoded.
    """
    pages = pages.withColumn("_host", host_of(F.col(url)))
    wrappers = infer_wrappers(pages.select(F.col("_host").alias("host"), F.col(html).alias("html")))
    by_host = wrappers.filter("template = '' and size(constant) > 0").select("host", F.col("constant").alias("_constant"))

    @F.arrow_udf("string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        steps: dict = {}
        for documents, wrapper in batches:
            out = []
            for document, constant in zip(documents, wrapper):
                parts = list(texts_of(document.as_py() or "", steps))
                slots = main_slots(parts, set(constant.as_py() or ()))
                text = "".join(text if not path else unescape(text) for path, text, _ in parts if not path or path in slots)
                out.append(" ".join(text.split()))
            yield pa.array(out, pa.string())

    return (pages.join(by_host, pages["_host"] == by_host["host"], "left").drop(by_host["host"])
            .withColumn("main_text", read(F.col(html), F.col("_constant"))).drop("_host", "_constant"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    read = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return read.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))
