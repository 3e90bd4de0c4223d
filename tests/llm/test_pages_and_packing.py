"""Page texts, packed sequences, archive audits and the whole pipeline."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from catalink.llm import fixity, html, jobs, packing

ARTICLE = "<h1>Title &amp; more</h1><p>First   long paragraph, with <b>bold</b> words; and more.<p>Short.<p>A second long paragraph, which goes on, and on, and ends."
TEXT = "Title & more\nFirst long paragraph, with bold words; and more.\nShort.\nA second long paragraph, which goes on, and on, and ends."
AROUND = '<nav><a href="/">Home</a></nav>{}<aside>See also, this and that, and more of it, much longer than the rest of the page, honestly.</aside><form>Name <input></form><footer>&copy; x</footer>'


def test_main_text():
    page = lambda body: f"<html><head><title>T</title><script>var t='</p>';</script></head><body>{body}</body></html>"
    assert html.main_text(page(AROUND.format(f"<article>{ARTICLE}<div class='comments'><p>I disagree, strongly, with all of it.</div></article>"))) == TEXT
    assert html.main_text(page(AROUND.format(f"<div class='page'><div class='text'>{ARTICLE}</div><div class='sidebar'><p>News, news, news.</div></div>"))) == TEXT
    assert html.main_text(f"<article>{ARTICLE}") == TEXT
    for empty in ("", "<p", "<!-- x", "<script>x", page("")):
        assert html.main_text(empty) == ""


def test_links_and_teasers_inside_the_article():
    """Made-up pages."""
    long = "<p>A long paragraph, which goes on, and on, with many words in it, and more of them; then it ends.</p>" * 3
    text = "\n".join(["A long paragraph, which goes on, and on, with many words in it, and more of them; then it ends."] * 3)
    links = "<ul class='x'>" + "<li><a href='/a'>Another story of the day</a></li>" * 4 + "</ul>"
    cards = "<h2>More</h2>" + "<div class='c'><h3><a href='/b'>Another story</a></h3><p>Read it</p></div>" * 4
    short = "<h2><a href='#s'>Things</a></h2><ul>" + "<li>salt</li>" * 9 + "</ul><p>Short.</p>"
    for name in ("article", "main"):
        page = f"<body><{name}><h1>Title</h1>{long}{links}{long}{short}{cards}</{name}></body>"
        assert html.main_text(page) == "\n".join(["Title", text, text, "Things", *["salt"] * 9, "Short."])


def test_topics_formulas_and_unclosed_elements():
    """Made-up pages."""
    long = "<p>A long paragraph, which goes on, and on, with many words in it, and more of them; then it ends.</p>" * 2
    line = "A long paragraph, which goes on, and on, with many words in it, and more of them; then it ends."
    for name in ("share-prices", "related-work", "social-history", "alert-systems"):
        page = f"<article>{long}<div class='{name}'>{long}</div><div class='comments'>{long}</div></article>"
        assert html.main_text(page) == "\n".join([line] * 4)
    assert html.main_text(f"<article>{long}<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p></article>").endswith("\nSo x=1 holds.")
    assert html.main_text(f"<article>{long}<object data='x'>{long}</article>") == "\n".join([line] * 4)


def test_packs_are_nearly_full():
    rng = random.Random(9)
    for lengths in ([300] * 1000, [rng.randint(290, 310) for _ in range(2100)], [1] * 5000, [], [4096, 4095, 1], [rng.randint(1, 4096) for _ in range(3000)]):
        plan = packing.plan_packs(dict(Counter(lengths)), 4096)
        assert Counter(n for pattern, count in plan for n in pattern * count) == Counter(lengths)
        assert all(sum(pattern) <= 4096 for pattern, _ in plan)
        assert sum(count for _, count in plan) <= 1.1 * sum(lengths) / 4096 + 1


def test_ids_made_from_titles():
    """Made-up pages."""
    long = "A long paragraph, which goes on, and on, with many words in it, and more of them; then it ends."
    part = lambda tag, name, title: f"<{tag} {name}><h2 id='social-impact'>{title}</h2><p>{long}</p><p>Short.</p></{tag}>"
    for tag in ("section", "div"):
        body = part(tag, "id='related-work'", "Related work") + part(tag, "id=market-share", "Market share")
        for name in ("comments", "sidebar-left", "related-posts"):
            body += part(tag, f"id='{name}'", "Other") + part(tag, f"class='x {name}'", "Other")
        body += "<div id='newsletter-of-today'><a href='/n'>Sign up</a></div>"
        want = "\n".join(["Title", "Related work", long, "Short.", "Market share", long, "Short."])
        assert html.main_text(f"<body><article><h1 id='the-share-of-all'>Title</h1>{body}</article></body>") == want


def test_pages_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", f"<article>{ARTICLE}", "x"), (None, None, "<p>é</p>", "x")], "page_id long, url string, html string, text string")
    got = html.extract_main_text(pages).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, "", 0), (1, TEXT, len(TEXT)), (None, "é", 1)]


def test_packing_keeps_every_id_once(spark):
    from tokenizers import Tokenizer

    tokenizer = jobs.read_tokenizer(os.environ["TOKENIZER_DIR"])
    encoder, rng = Tokenizer.from_str(tokenizer), random.Random(8)
    texts = [None, "", " ", "It's\u00a0one, two.", "é😀 <|endoftext|>"] + [" ".join(rng.choice(["the", "Cat,", "ran7", "über"]) for _ in range(rng.randint(1, 150))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(5)
    rows = packing.pack_documents(docs, tokenizer, size=64, keep_ids=True).toPandas().sort_values(["doc_id", "start"])
    for i, own in rows.groupby("doc_id"):
        want = [*encoder.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert np.concatenate(own.ids.tolist()).tolist() == want and set(own.doc_tokens) == {len(want)}
        assert [zlib.crc32(np.array(x, "<u4").tobytes()) for x in own.ids] == own.ids_crc32.tolist()
    assert rows.doc_id.nunique() == len(texts)
    packed = rows.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (packed.offset + packed.length == ends).all() and ends.max() <= 64
    assert ends.groupby(packed.sequence_id).max().mean() > 60
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def test_workers_remember_few_words(monkeypatch):
    """Texts in which no word comes twice, made up for the test."""
    from tokenizers import Tokenizer

    encoder, known = Tokenizer.from_str(jobs.read_tokenizer(os.environ["TOKENIZER_DIR"])), {}
    monkeypatch.setattr(packing, "CACHED_WORDS", 100)
    monkeypatch.setattr(packing, "GROUP_BYTES", 2000)
    texts = [" ".join(f"Word{k}x{i}," for i in range(200)) for k in range(9)]
    for _ in range(2):
        found = [*packing._texts_ids(pa.array(texts, pa.binary()), encoder, known)]
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [encoder.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(known) == 100


def test_audit_finds_damage_only(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 64)
    rows = [(f"a{k % 3}", k // 3 * 20, bytes([k % 256]) * 20, "x") for k in range(3000)]
    schema = "archive string, offset long, record binary, digest string"
    whole = spark.createDataFrame(rows, schema)
    assert fixity.audit_replicas(whole, whole.repartition(7)).count() == 0
    bad = list(rows)
    bad[100] = (*rows[100][:2], b"?" * 20, "x")
    del bad[2000]
    bad += [("a9", 0, None, "x"), rows[5]]
    got = {(r.archive, r.offset, r.status) for r in fixity.audit_replicas(whole, spark.createDataFrame(bad, schema)).collect()}
    assert got == {(*rows[100][:2], "changed"), (*rows[2000][:2], "missing"), ("a9", 0, "extra"), (*rows[5][:2], "extra")}
    assert fixity.audit_replicas(whole.limit(0), whole.limit(0)).count() == 0


def test_pipeline_on_odd_tables(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert 0 < packed.select("doc_id").distinct().count() < docs.select("doc_id").distinct().count()
    kept = corpus_pipeline.mask_personal_data(spark, docs, f"{data_dir}/odd")
    assert kept.columns == docs.columns and kept.where(F.col("n_chars") != F.length("text")).isEmpty()


def test_deeply_nested_pages_take_linear_time():
    """Unclosed elements of many kinds, 20,000 levels deep."""
    began = time.monotonic()
    assert html.main_text("<div>" * 20_000 + "Text, here." + "</div>" * 20_000) == "Text, here."
    for page in ("<div>word, " * 20_000, "<span>" * 20_000 + "<h2>a, b</h2>" * 20_000, "<object>a, b " * 20_000, "<ul><li>a, b." * 10_000):
        html.main_text(page)
    assert time.monotonic() - began < 30


def test_pages_of_an_empty_table(spark):
    assert html.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
