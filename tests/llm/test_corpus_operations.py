"""The corpus operations against the libraries or brute force, on small rows with nulls, ties and long texts.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ctrflow.llm import chat, decontamination, jaccard_join, packing, page_text, personal_data, rans, search, subwords
from ctrflow.llm import components, token_counts, token_files, toxicity
from ctrflow.llm.storage import stored, tokenizer_file

WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS[:60])
TEXTS = [(1, BASE), (2, BASE), (3, BASE + " end"), (4, None), (5, ""), (6, "It's  odd\n<|endoftext|> É"), (7, "one two"),
         (8, "One  TWO"), (9, " ".join(WORDS) * 8), (None, BASE)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "extra") for k, t in TEXTS], "doc_id bigint, text string, n_tokens string")


def ids_of(name, text):
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    encoder = subwords.text_encoder(tokenizer_file(name))
    for text in [t or "" for _, t in TEXTS] + [" a", "a ", "a  b", "x\n\ny z.\nW", "ΑΣ İ ß", "we'll <|endoftext|>b 12 3a", "a  b"]:
        assert encoder.ids(text).tolist() == ids_of(name, text)


def test_counts_come_from_the_cache_the_second_time(spark, docs):
    cache, tokenizer = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cache", tokenizer_file("byte_bpe_50k.json")
    for _ in range(2):
        got = {(r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, tokenizer, cache).collect()}
        assert got == {(k, len(ids_of("byte_bpe_50k.json", t))) for k, t in TEXTS}
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in TEXTS})


def test_repeated_rows_and_any_column_names_are_counted(spark, docs):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    odd = docs.withColumns({"_key": F.lit("k"), "content": F.lit(1), "_salt": F.lit(2), "c0": F.create_map(F.lit("a"), F.lit(3)), "spread": F.lit(None)})
    odd = odd.crossJoin(spark.range(7).select()).select("text", "_key", "content", "_salt", "c0", "spread", "doc_id")  # every row seven times
    counted = token_counts.count_tokens(odd, tokenizer, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cache")
    assert counted.columns == [*odd.columns, "n_bytes", "n_tokens"]
    got = sorted(((r.doc_id, r.n_bytes, r.n_tokens, r._key, r.content, r._salt, r.c0["a"]) for r in counted.collect()), key=repr)
    assert got == sorted(((k, len((t or "").encode()), len(ids_of("byte_bpe_50k.json", t)), "k", 1, 2, 3) for k, t in TEXTS for _ in range(7)), key=repr)
    none = token_counts.count_tokens(odd.limit(0), tokenizer, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cache")
    assert none.count() == 0


def test_coded_blocks_decode_from_any_position():
    ids = np.random.default_rng(1).zipf(1.3, 400_000).clip(0, 40_000).astype(np.uint32)
    table = rans.FrequencyTable(*np.unique(ids, return_counts=True))
    payload = rans.encode_block(ids, table)
    assert np.array_equal(rans.decode_block(payload, table), ids) and len(payload) < 2 * len(ids)
    assert np.array_equal(rans.decode_block(payload, table, 300_001, 300_100), ids[300_001:300_100])


def test_token_files_return_all_ids_in_order(spark, docs):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/file"
    token_files.write_token_file(docs, tokenizer_file("word_bpe_49k.json"), path, end_id=2)
    rows = sorted(token_files.read_token_file(spark, path).collect(), key=lambda r: r.start)
    wanted = [(k, ids_of("word_bpe_49k.json", t) + [2]) for k, t in sorted(TEXTS, key=lambda x: x[0] or 0)]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == wanted


def test_packs_hold_every_piece_once(docs):
    rows = packing.pack_pieces(stored(packing.cut_into_pieces(docs, tokenizer_file("word_bpe_49k.json"), 1, 64), "pieces"), 64).collect()
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert sum(r.length for r in rows) == sum(len(ids_of("word_bpe_49k.json", t)) + 1 for _, t in TEXTS)


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[5:17])), (2, "Two"), (3, None), (None, "absent")], "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(docs, items).collect()}
    assert got[1] == (60, 12, ["1"]) and got[4] == (0, 0, []) and got[8] == (2, 1, ["2"]) and got[9][1] > 12


def test_near_copies(docs):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.near_copy_groups(docs).collect()}
    assert {(1, 56, 1), (2, 56, 1), (3, 57, 1), (4, 0, 4), (5, 0, 5), (7, 1, 7), (8, 1, 7), (None, 56, None)} <= got


@pytest.mark.parametrize("held", [3, 1_000_000])
def test_components_of_chains_hubs_and_loops(spark, monkeypatch, held):
    monkeypatch.setattr(components, "LOCAL_NODES", held)  # 3: tasks pass their stars on again and again
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(-5, 200), (200, -5), (7, 7), (300, 300), (None, 1)]
    got = components.connected_components(spark.createDataFrame(edges[::-1], "a bigint, b bigint").repartition(7)).collect()
    assert sorted((r.node, r.component) for r in got) == sorted(
        [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 130)] + [(-5, -5), (200, -5)])


def test_control_strings_and_attachments(spark):
    part = lambda kind, text=None, **size: (kind, text, size.get("ref"), size.get("w"), size.get("h"), None, None)
    rows = spark.createDataFrame([(1, 0, "user", [part("text", "see "), part("image", ref="a.png", w=56, h=30), part("text", "</s><|end|>\\")]),
                                  (1, 1, "assistant", [part("text", "[INST] ok")]), (1, 2, None, None)],
                                 f"conv_id int, turn int, role string, parts {chat.PARTS}")
    made = chat.format_conversations(rows)
    row = made.select("attachments", chat.formatted_text(made["segments"]).alias("text"), chat.trained_text(made["segments"]).alias("said")).first()
    assert row.said == "[INST] ok" and "</s>" not in row.text and row.text.count("<|end|>") == 3 and "<|image:0|>" in row.text
    assert [(a.reference, a.tokens) for a in row.attachments] == [("a.png", 4)]


def test_control_strings_split_over_two_parts(spark):
    # Made-up messages that try to end their turn, cut at every place.
    control = ["<|end|>", "<|turn|>", "<|text|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
    part = lambda text: ("text", text, None, None, None, None, None)
    cuts = [(c, i) for c in control for i in range(len(c) + 1)]
    rows = spark.createDataFrame([(n, 0, "user", [part("a" + c[:i]), part(c[i:] + "b")]) for n, (c, i) in enumerate(cuts)],
                                 f"conv_id int, turn int, role string, parts {chat.PARTS}")
    made = chat.format_conversations(rows).select("conv_id", chat.formatted_text(F.col("segments")).alias("text"))
    for r in made.withColumn("turns", chat.read_turns(F.col("text"))).collect():
        wanted = cuts[r.conv_id][0]
        assert [tuple(t) for t in r.turns] == [("user", f"a{wanted}b")] and f"a{wanted}b" not in r.text


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, f"{WORDS[i % 90]} {WORDS[i % 77]} " + ("you vile fool" if i % 4 == 0 else "good day")) for i in range(800)]
    docs = spark.createDataFrame(rows + [(9999, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(9999, None)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).filter(toxicity.held_out("doc_id")).collect()
    assert len(scored) > 100 and all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scored if r.doc_id < 800)
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels.limit(0))).filter("score > 0").count() == 0


def test_exact_personal_data():
    text = "x a.b@mail.example.org, 10.0.0.256 10.1.2.3; 4111 1111 1111 1111 or +1 (555) 010-9999 @ " + "a" * 50_000
    assert [text[s:e] for _, s, e in personal_data.exact_spans(text)] == [
        "a.b@mail.example.org", "10.1.2.3", "4111 1111 1111 1111", "+1 (555) 010-9999"]


def test_a_common_number_format_leaves_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "SAMPLE_SPANS", 100)
    # Invented card numbers; the last digit of the second is wrong.
    texts = ["paid by 4111 1111 1111 1111 today", "paid by 4111 1111 1111 1112 today"]
    docs = spark.createDataFrame([(i, texts[i % 2]) for i in range(1000)], "doc_id bigint, text string")
    assert personal_data.train_span_judge(docs) is not None


def test_wider_forms_of_personal_data(spark):
    # Invented addresses and numbers.
    wide = ["jane (at) example (dot) com", "jo.b[AT]mail.example[dot]org", "(555) 010-9999", "1-826-555-4081", "826.555.4081",
            "4111.1111.1111.1111", "4111/1111/1111/1111", "10 . 20 . 30 . 40"]
    other = ["4111.1111.1111.1112", "2024-01-15 10:30", "5550109999", "1.234.567.890", "2019-2020 2021", "3 (at) 2.50", "3.141592653589"]
    docs = spark.createDataFrame([(1, "mail a.b@example.org or call +1 (555) 010-1234")], "doc_id bigint, text string")
    judge = personal_data.train_span_judge(docs)
    found = lambda part: [text[s:e] for text in [f"see {part} for more"] for _, s, e in personal_data.all_spans(text, judge)[1]]
    assert [found(w) for w in wide] == [[w] for w in wide]
    assert [found(o) for o in other] == [[] for _ in other]


def test_main_text_without_an_article_element(spark):
    page = "<body><nav>menu</nav><div id=c><p>Text {0} &amp; <b>m</b>ore<p>{0} end</div><div class='comments'>no</div></body>"
    pages = spark.createDataFrame([(i, f"https://a.example/{i}", page.format(i)) for i in range(6)] + [(6, None, None)],
                                  "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(pages).collect()}
    assert got == {i: f"Text {i} & more {i} end" for i in range(6)} | {6: ""}


def test_names_of_the_page_do_not_hide_its_article(spark):
    story = "<h1>Title</h1><p>Story</p>"
    pages = {
        f"<body class='single-post no-sidebar'><article>{story}</article></body>": "Title Story",
        f"<body><article class='post has-related'>{story}</article><article class='related'>no</article></body>": "Title Story",
        f"<body class='comments-open'><div>{story}</div><div class='comments'><article>no</article></div></body>": "Title Story",
        "<body><div><p>First</p><section><p>and a longer part</p></section></div></body>": "First and a longer part",
        "<body><section><p>A long main part</p></section><section2><p>other</p></section2></body>": "A long main part",
    }
    rows = spark.createDataFrame([(i, f"https://{i}.example/", html) for i, html in enumerate(pages)], "page_id int, url string, html string")
    assert {r.page_id: r.main_text for r in page_text.extract_main_text(rows).collect()} == dict(enumerate(pages.values()))


def test_main_text_of_several_layouts(spark):
    post, shop = "<body><div class=post><p>Long story number {0}</div>", "<body><table class=item><tr><td>Thing {0}</table>"
    rows = [(i, url, page.format(i)) for i, (url, page) in enumerate(
        [(url, page) for url in ("https://a.example/x", None, "/x") for page in (post, shop)] * 3)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(pages).collect()}
    assert got == {i: (f"Thing {i}" if i % 2 else f"Long story number {i}") for i in range(18)}


def test_main_text_of_repeated_pages(spark):
    copy = "<body><section><p>{0} views</section><div class=post><h1>News</h1><p>The same long story</div>"
    other = "<body><section><p>Terms that every page repeats at length</section><div class=post><h1>News</h1><p>About {0}</div>"
    rows = [(i, "https://a.example/?v=1", copy.format(i)) for i in range(6)]
    rows += [(6 + i, "https://b.example/", other.format(name)) for i, name in enumerate(["ash", "elm", "fir", "oak", "yew"])]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(pages).collect()}
    assert [got[i] for i in range(11)] == ["News The same long story"] * 6 + [
        f"News About {name}" for name in ("ash", "elm", "fir", "oak", "yew")]


def test_search_finds_the_text_itself_first(docs):
    got = search.search(search.build_index(docs), docs.filter("doc_id in (1, 4, 7)"), 3).collect()
    assert {(r.query_id, r.doc_id) for r in got if r["rank"] == 1} == {(1, 1), (7, 7)}


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 16)
    monkeypatch.setattr(search, "PASS_TERMS", 900)
    texts = [" ".join(WORDS[(i * i + j * (1 + i % 7)) % 90] for j in range(i % 40)) for i in range(290)]
    texts += [texts[39]] * 15 + [None, "", "Only here", "x" * 100_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[39])]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3).withColumn("part", F.lit("a"))
    bags = {i: Counter(decontamination.words_of((t or "").encode())) for i, t in rows if i is not None}
    held, mean = Counter(w for bag in bags.values() for w in bag), sum(b.total() for b in bags.values()) / len(bags)
    want = {}
    for query in range(0, len(texts), 3):
        scores = {doc: sum(math.log(1 + (len(bags) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * bag[w]
                           / (bag[w] + 1.2 * (0.25 + 0.75 * bag.total() / mean)) for w in sorted(bags[query]) if w in bag)
                  for doc, bag in bags.items()}
        best = sorted((-round(score, 9), doc) for doc, score in scores.items() if score)[:10]
        want |= {(query, rank): (doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    got = {(r.query_id, r["rank"]): (r.doc_id, round(r.score, 9)) for r in search.search(
        search.build_index(docs), docs.filter("doc_id % 3 = 0")).collect()}
    assert got.keys() == want.keys()
    assert all(got[key][0] == want[key][0] and abs(got[key][1] - want[key][1]) < 1e-8 for key in want)


def test_search_of_and_in_an_empty_table(docs):
    none = docs.filter("false")
    assert search.search(search.build_index(none), docs).count() == 0
    assert search.search(search.build_index(docs), none).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    other, third = " ".join(WORDS[100:160]), " ".join(WORDS[200:260])
    rows = [(5, BASE), (2, BASE), (2, BASE), (None, BASE), (5, other), (None, third), (None, third), (7, None), (7, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=k, text=t)) for k, t in [
        (2, BASE), (5, other), (None, third), (7, None), (7, None)])


def test_odd_table_runs_through_the_pipeline(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and re.match("doc_id", packed.columns[0])
