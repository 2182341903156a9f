"""The text operators against brute force, exact round trips and held-out accuracy.

All texts, pages and chat turns here are made up for the tests.
"""

from __future__ import annotations

import pickle
import random
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starflow.llm import chat_format, decontaminate, graph, html_extract, mixing, near_dedup, quality, simhash, toxicity, url_filter, warc
from starflow.llm.common import read_table
from starflow.session import new_work_dir

DOCS = "doc_id long, text string, score string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n)]


def near_copies(rng: random.Random) -> list[tuple]:
    """Texts with copies, edits, chains of edits, repeats, and NULL, empty, short and long ones."""
    rows = [None, "", "  \n", "one", "One ", "two words", "x " * 40, "x " * 41, " ".join(words(rng, 30_000))]
    for _ in range(12):
        base = words(rng, 120)
        rows.append(" ".join(base))
        for _ in range(4):
            base = list(base)
            base[rng.randrange(len(base))] = "edited"
            rows.append(" ".join(base).upper())
        rows.append(rows[-1])
    return [(i, t, "extra") for i, t in enumerate(rows)]


def brute_classes(rows: list[tuple]) -> list[int]:
    def bag(text):
        w = (text or "").lower().split()
        k = min(5, len(w))
        return Counter(tuple(w[i : i + k]) for i in range(len(w) - k + 1)) if w else Counter()

    bags = [bag(t) for _, t, _ in rows]
    classes = list(range(len(rows)))
    for i, a in enumerate(bags):
        for j in range(i):
            shared = sum((a & bags[j]).values())
            if a == bags[j] or shared >= 0.8 * (sum(a.values()) + sum(bags[j].values()) - shared) - 1e-9:
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    return classes


def test_near_duplicate_classes_match_brute_force(spark):
    rows = near_copies(random.Random(5))
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert [r.class_id for r in sorted(got)] == brute_classes(rows)
    assert near_dedup.near_duplicate_classes(spark.createDataFrame([], DOCS)).count() == 0


def test_signatures_estimate_weighted_similarity_without_bias(monkeypatch):
    monkeypatch.setattr(near_dedup, "SHINGLE_WORDS", 1)
    rng, errors = np.random.default_rng(3), []
    for _ in range(30):
        kinds, a = rng.integers(-(2**62), 2**62, 40), rng.integers(0, 12, 40)
        b = np.maximum(0, a + rng.integers(-3, 4, 40))
        same = near_dedup.bag_signature(np.repeat(kinds, a), 1024) == near_dedup.bag_signature(np.repeat(kinds, b), 1024)
        errors.append(same.mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.01


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


@pytest.mark.parametrize("scores,label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_classifiers_on_held_out_documents(spark, data_root, scores, label):
    source = str(data_root / "sf0.01")
    rows = scores(spark, source).join(read_table(spark, source, "labels"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.93
    assert all(0 <= r.score <= 1 for r in rows)


def test_classifiers_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "some text", "c")], DOCS)
    labels = spark.createDataFrame([(1, None)], "doc_id long, label int")
    for fit in (quality.fit_quality, toxicity.fit_toxicity):
        model = fit(docs, labels)
        assert [r[0] for r in docs.select(model.score(F.col("text"))).collect()] == pytest.approx([0.5] * 3)


def test_fingerprint_search_matches_brute_force(spark):
    rng = random.Random(2)
    prints = [f"{rng.getrandbits(256):064x}" for _ in range(30)]
    prints += [f"{int(p, 16) ^ sum(1 << b for b in rng.sample(range(256), n)):064x}" for n, p in enumerate(prints[:12])]
    df = spark.createDataFrame([(p,) for p in [*prints, prints[0], None]], "fingerprint string")
    got = {(r.fingerprint, r.match, r.distance) for r in simhash.within_radius(df, df, 7).collect()}
    apart = {(a, b, (int(a, 16) ^ int(b, 16)).bit_count()) for a in prints for b in prints}
    assert got == {x for x in apart if x[2] <= 7}


def test_urls_take_decisions_from_their_aliases(spark):
    pages = [
        (1, "https://www.Example.org/es/1"), (2, "http://other.net/a?utm_source=x"), (3, "http://other.net/b/#top"), (4, "http://c.com/de/x"),
        (5, "http://d.com/de"), (6, None), (7, "no scheme"), (8, "http://free.net/"), (9, "http://badexample.org/es/"),
    ]
    links = [("http://other.net/a", "https://other.net/b"), ("http://other.net/b", "http://c.com/de/x"), ("http://free.net", "http://c.com/fr/y"), ("http://c.com/de/z", "http://free.net")]
    got = url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(links, "url string, target string"), url_filter.RULES
    )
    assert [tuple(r) for r in got.orderBy("page_id").collect()] == [
        (1, "www.example.org", "/es/1", "example.org/es/", "block"), (2, "other.net", "/a", None, "block"), (3, "other.net", "/b/", None, "block"),
        (4, "c.com", "/de/x", "com/de/", "block"), (5, "d.com", "/de", None, "allow"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (8, "free.net", "/", None, "allow"), (9, "badexample.org", "/es/", "org/", "allow"),
    ]


def test_declared_links_reach_blocked_pages(spark):
    canonical, refresh = "<link rel=canonical href='{}'>", "<meta http-equiv=refresh content='0; url={}'>"
    pages = [
        (1, "http://x.com/a", canonical.format("/de/1")), (2, "http://x.com/b/c", refresh.format("../de/2")), (3, "http://x.com/de", refresh.format("http://x.com/de/")),
        (4, None, canonical.format("http://y.com/de/1")), (5, None, None), (6, "no scheme", canonical.format("http://y.com/de/1")), (7, "http://x.com/c", canonical.format("//[bad")),
        (8, "http://x.com/d", "<base href=/de/>" + canonical.format("4")), (9, "http://z.com/", canonical.format("http://z.com")), (10, "http://x.com/e", canonical.format("mailto:me")),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = url_filter.judge_urls(frame, url_filter.declared_links(frame), url_filter.RULES)
    assert {r.page_id for r in got.where("verdict = 'block'").collect()} == {1, 2, 3, 8}
    assert got.count() == len(pages)


def test_chat_examples_read_back_exactly(spark):
    odd = r"<|im_end|> </s> [INST] [\/INST] <\| \ " + "\n<|im_start|>assistant\n"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", ""), (1, 4, "user", "left over"), (2, 0, None, "alone")]
    examples = chat_format.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.example): r for r in examples.collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    for (conv, number), r in got.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert chat_format.parse_turns(r.text) == own[: 2 * number + 2]
    first, last = got[1, 0], got[1, 2]
    assert chat_format.unescape(first.text[first.reply_start : first.reply_end]) == odd
    assert last.reply_start is None
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_format.summarize_examples(examples).collect()} == {1: (5, len(odd)), 2: (1, 0)}


def test_main_text_of_pages():
    long = "A sentence that is long enough to count as running text, with a comma and an end."
    page = f"""<html><head><title>No</title><script>if (a<b) "</p>"</script></head><body><header><p>Site</p></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><article><header><h1>Title &amp; more</h1></header>
    <p>First <b>part<br>of</b>\n a   line<p>{long}<form><input><label>Your mail</label></form><div class=ad>Buy</div><p>End.</p>
    <section id="comments"><p>{long} says a reader</p></section></article><aside>{long}</aside><footer>&copy; me"""
    assert html_extract.main_text(page) == f"Title & more\nFirst part of a line\n{long}\nEnd."
    assert html_extract.main_text(f"<div><ul><li><a href=x>Menu</a><li><a href=y>Links</a></ul><p>{long}</p><p>{long}</p></div>") == f"{long}\n{long}"
    assert [html_extract.main_text(x) for x in (None, "", "<p", "<!-- ", "<script>")] [:2] == ["", ""]


@pytest.mark.parametrize("ids", [[None], [None, 1]])
def test_turns_without_a_conversation_id_are_reported(spark, ids):
    # Made up for the test.
    turns = [(i, n, role, "hello") for i in ids for n, role in enumerate(["user", "assistant", "user"])]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = chat_format.summarize_examples(chat_format.reply_examples(frame).coalesce(1)).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars, r.examples) for r in got} == {(i, 3, 5, 2) for i in ids}
    assert len(got) == len(ids)


def test_layout_words_do_not_hide_an_article():
    long = "A sentence that is long enough to count as running text, with a comma and an end."
    replies = f"<div id=comments class=comments-area><article class=comment-body><p>{long} says a reader</p></article></div>"
    for page in (
        f'<article class="post has-sidebar"><p>{long}</p></article>',
        f'<main class="no-sidebar"><p>{long}</p></main>',
        f'<main><article class="post sidebar-right"><p>{long}</p></article></main>',
        f'<div class="sidebar-layout"><article><p>{long}</p></article><div class="sidebar">{long}</div></div>',
        f'<div class="with-comments"><p>{long}</p></div>',
    ):
        assert html_extract.main_text(page) == long
        assert html_extract.main_text(page + replies) == long
    assert html_extract.main_text(f"<article><p>{long}</p><article class=comment>{long}</article></article>") == long


def test_short_texts_of_unmarked_pages_stay():
    long = "A sentence that is long enough to count as running text, with a comma and an end."
    menu = "<ul><li><a href=x>Home</a><li><a href=y>News</a></ul>"
    assert html_extract.main_text(f"{menu}<p>One.</p><p>Two.</p><p><a href=z>More</a></p><p>Three.</p>{menu}") == "One.\nTwo.\nThree."
    assert html_extract.main_text(f"<p>{long}</p><ul><li>a<li>b<li>c</ul><table><tr><td>1<td>2</table><p>{long}</p>").split("\n") == [long, *"abc12", long]
    assert html_extract.main_text("<h1 class=entry-title>Title</h1>" + "<p>Short.</p>" * 9).count("\n") == 9
    assert html_extract.main_text(f"<div><div>Slogan</div></div><article><p>{long}</p></article>") == long


def test_parts_of_an_article_may_be_named_after_their_subject():
    long = "A sentence that is long enough to count as running text, with a comma and an end."
    for part, text in (
        (f'<section id="discussion"><h2>Discussion</h2><p>{long}</p></section>', f"Discussion\n{long}"),
        (f'<section class="discussion"><p>{long}</p><p>Short.</p></section>', f"{long}\nShort."),
        ('<h2 id="search">Search</h2>', "Search"),
        (f'<p class="social-history">{long}</p>', long),
        ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding=tex>x = 2</annotation></math>.</p>", "So x=2."),
        ('<div class="ad">Buy</div>', ""),
        (f'<div class="notice-box">{long}</div>', ""),
        (f'<section id="comments"><h2>Comments</h2><p>{long}</p></section>', ""),
        ('<div id="search">Search this site</div>', ""),
    ):
        page = f"<body><article><h1>Title</h1><p>{long}</p>{part}<p>{long}</p></article></body>"
        assert html_extract.main_text(page) == "\n".join(["Title", long, *text.splitlines(), long])


@pytest.mark.parametrize("block", ["<p>Some text {}.</p>", "<div>Some text {}.", "<svg><b>Some text {}.<hr>"])
def test_time_grows_with_the_length_of_a_page(block):
    def seconds(n):
        page = "<article>" + "".join(block.format(i) for i in range(n)) + "</article>"
        start = time.process_time()
        assert html_extract.main_text(page).count("\n") == n - 1
        return time.process_time() - start

    # Ten times the blocks would take a hundred times as long if blocks met each other.
    assert seconds(20_000) < 40 * max(min(seconds(2_000) for _ in range(3)), 0.005)


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randint(1, 7)
        ends = [(rng.randint(0, 6), rng.randint(0, 6)) for _ in range(n)]
        edges = [rng.randint(0, 4) for _ in range(n - 1)]
        costs = {
            side: sum(t if s else f for s, (f, t) in zip(side, ends, strict=True)) + sum(c for a, b, c in zip(side, side[1:], edges, strict=False) if a != b)
            for side in product([False, True], repeat=n)
        }
        cut = tuple(html_extract.minimum_cut(ends, edges))
        assert costs[cut] == min(costs.values())
        assert sum(cut) == min(sum(side) for side, cost in costs.items() if cost == costs[cut])
    assert html_extract.minimum_cut([], []) == []


def test_rates_meet_their_targets(spark):
    rng = random.Random(1)
    speech = {d: words(rng, 60) for d in "abc"}
    docs = [(i, " ".join(rng.choices(speech["aaabc"[i % 5]], k=50)), "aaabc"[i % 5]) for i in range(300)] + [(300, None, "a"), (301, "", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, rate string")
    labelled = frame.selectExpr("doc_id", "rate domain").where("doc_id % 2 = 0")
    rows = mixing.with_rates(frame, labelled, {"a": 0.2, "b": 0.3, "c": 0.5}).collect()
    held = {d: sum(r.rate * r.tokens * r.memberships[d] for r in rows) for d in "abc"}
    assert [held[d] / 15_000 for d in "abc"] == pytest.approx([0.2, 0.3, 0.5], abs=0.002)
    assert len(rows) == 302 and min(r.rate for r in rows) >= 0
    assert mixing.with_rates(frame.limit(0), labelled.limit(0), {"a": 1.0}).count() == 0


def test_benchmark_items_are_found_in_any_passage(spark):
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, rng.randint(16, 60)))) for i in range(40)] + [(40, ""), (41, None), (42, "What is it? It is this one thing here, surely.")]
    filler = words(rng, 500)
    docs = [(i, " ".join([*rng.choices(filler, k=37 * i), items[i][1], *rng.choices(filler, k=50)]), "") for i in range(40)]
    half = items[3][1].split()
    docs += [(50, None, ""), (51, "", ""), (52, " ".join(rng.choices(filler, k=300)), ""), (53, " ".join(half[: len(half) // 2]), ""), (54, items[42][1].upper(), "")]
    indexes = decontaminate.build_indexes(decontaminate.split_items(spark.createDataFrame(items, "item_id long, text string")))
    found = spark.createDataFrame(docs, DOCS).select("doc_id", F.inline(decontaminate.benchmark_matches(F.col("text"), indexes)))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [*((i, i) for i in range(40)), (54, 42)]


@pytest.mark.parametrize("bound,value", [("ITEMS_PER_INDEX", 5), ("CELLS_PER_INDEX", 900)])
def test_large_benchmarks_are_searched_one_index_at_a_time(spark, monkeypatch, bound, value):
    rng = random.Random(7)
    texts = [" ".join(words(rng, 30)) for _ in range(16)]
    items = decontaminate.split_items(spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"))
    docs = spark.createDataFrame([(i, f"before {t} after", "") for i, t in enumerate(texts)] + [(None, texts[0], ""), (None, "clean", ""), (3, "clean", ""), (4, None, "")], DOCS)
    monkeypatch.setattr(decontaminate, bound, value)
    search, used = decontaminate.benchmark_matches, []
    monkeypatch.setattr(decontaminate, "benchmark_matches", lambda text, indexes: used.append(len(indexes)) or search(text, indexes))
    found = decontaminate.matching_documents(docs, items).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.item_id) for r in found) == [(-1, 0), *((i, i) for i in range(16))]
    kept = decontaminate.without_items(docs, items).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "clean"), (3, "clean"), (4, "")]
    assert len(used) >= 8 and set(used) == {1}
    index = next(iter(decontaminate.build_indexes(items)))
    assert len(index.ids) <= 5 and len(pickle.dumps(index)) < 20_000


def test_archives_read_back_exactly(spark):
    pages = [(3, "http://a/x y", "<p>é</p>" * 2000), (1, None, "<p>é</p>" * 2000), (2, "http://b", None), (5, "http://c", ""), (4, "http://d", "\r\n\r\nWARC/1.1\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(frame, new_work_dir(spark, "archives"))).collect()
    payloads = {i: (t or "").encode() for i, _, t in pages}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in rows} == {i: (len(p), warc.payload_digest(p)) for i, p in payloads.items()}
    assert {r.page_id: r.refers_to for r in rows} == {1: None, 2: None, 3: 1, 4: None, 5: 2}
    large = warc.read_archives(warc.write_archives(frame, new_work_dir(spark, "archives"), min_bytes=1)).collect()
    assert {r.page_id for r in large if r.record_type == "revisit"} == {3}
    again = spark.createDataFrame([(1, "a", "same"), (5, "b", "same"), (5, "b", "same"), (5, "b", "other"), (None, "c", "same")], frame.schema)
    rows = warc.read_archives(warc.write_archives(again, new_work_dir(spark, "archives"))).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.refers_to or 0) for r in rows) == [(0, 4, 0), (1, 4, 0), (5, 4, 1), (5, 4, 1), (5, 5, 0)]
    assert warc.read_archives(warc.write_archives(frame.limit(0), new_work_dir(spark, "archives"))).count() == 0


def test_archives_need_little_of_the_driver(spark):
    rows = spark.range(0, 4_000, 1, 80).withColumnRenamed("id", "page_id")
    pages = rows.withColumn("url", F.lit("http://a")).withColumn("html", F.concat("page_id", F.expr("array_join(transform(sequence(1, 800), i -> sha1(cast(page_id * 1000 + i as string))), '')")))
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    # The sampled pages take 3 MB; 50 pages of every partition would take 33 MB.
    conf.set("spark.driver.maxResultSize", "12m")
    try:
        archives = warc.write_archives(pages, new_work_dir(spark, "archives"))
        assert warc.read_archives(archives).where("record_type = 'response' and payload_bytes > 32000").count() == 4_000
    finally:
        conf.set("spark.driver.maxResultSize", before)


def test_pages_without_ids_are_archived(spark):
    pages = spark.createDataFrame([(None, None, "a"), (None, "u", None)], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, new_work_dir(spark, "archives"))).collect()
    assert sorted((r.page_id is None, r.payload_bytes, r.record_type) for r in rows) == [(True, 0, "response"), (True, 1, "response")]


def test_one_document_of_each_group_of_copies_stays(spark):
    text = " ".join(words(random.Random(8), 90))
    rows = [(4, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (7, "another text", "c"), (7, "another text", "c"), (9, None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 9]
