"""Quality rules, personal data, toxicity, decontamination and URL verdicts on built rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalink.llm import decontaminate, privacy, quality, reputation, toxicity
from catalink.llm.reputation import Rule

ODD = [None, "", " \n\t ", "one", "a b\n\na b\na b", "x " * 3000, "é😀 #1 %% <b>\x0bq\x0cq\rq " * 20]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_text_counts_equal_brute_force(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice("abc") for _ in range(rng.randint(3, 60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words int")
    for r in quality.filter_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_limits_follow_the_group(spark):
    """Symbols are usual in one source and make a text fail in the other."""
    rng = random.Random(2)
    rows = [(i, prose(rng, 80).replace(" ", " # ") if i % 2 else prose(rng, 80), "en", f"s{i % 2}") for i in range(400)]
    rows.append((1000, prose(rng, 80).replace(" ", " # "), "en", "s0"))
    kept = {r.doc_id: r.kept for r in quality.filter_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), borrowed=0).collect()}
    assert not kept[1000] and sum(kept.values()) >= 380


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(d: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda x: re.sub("[^0-9]", "", x)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    return [(k, *m.span()) for k, p, good in kinds for m in re.finditer(p, text) if good(m[0])]


def test_personal_data_equals_brute_force(spark):
    """Made-up addresses and numbers."""
    rng = random.Random(3)
    parts = ["a@b.c", "_x@y.zz", "@", ".", "1.2.3.4", "300.1.1.1", "4929348385146306", "4929-3483 8514-6306", " ", "-", "+1 (017) 555-7713", "+", "7", "é", "😀", "word", "001"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(400)] + ["a" * 20000 + "@", "1.2.3.4 " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.personal_data_digest(docs).collect():
        want = plain_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest(), texts[r.doc_id]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == n for k, *_ in want) for n in ("email", "ip", "card", "phone"))


def test_checksums_context_and_masking(spark):
    """Made-up numbers; the first account number has a valid checksum, the second hasn't."""
    text = "Account GB82 WEST 1234 5698 7654 32 not GB83 WEST 1234 5698 7654 32, call 555-123-4567; part 555-123-4567, me@x.org"
    docs = spark.createDataFrame([(1, text, 5), (2, None, 6)], "doc_id long, text string, kind int")
    found = privacy.find_personal_data(docs).where("doc_id = 1").first().found
    assert [text[s.start : s.end] for s in found] == ["me@x.org", "GB82 WEST 1234 5698 7654 32", "555-123-4567"]
    masked = {r.doc_id: r for r in privacy.mask_personal_data(docs).collect()}
    assert "[iban]" in masked[1].text and "[email]" in masked[1].text and "GB83" in masked[1].text
    assert masked[2].text is None and masked[2].kind == 6


def test_spans_before_other_text_and_clashing_names(spark):
    """Made-up numbers; the account number has a valid checksum."""
    texts = ["ES91 2100 0418 4502 0005 1332 Gracias", "call 555-123-4567.", "call 555-123-4567.8"]
    docs = spark.createDataFrame([(t, "a", "b", n) for n, t in enumerate(texts)], "text string, _t string, _m_email string, `x.y` int")
    masked = privacy.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect()), key=lambda r: r[3]) == [("[iban] Gracias", "a", "b", 0), ("call [local_phone].", "a", "b", 1), (texts[2], "a", "b", 2)]


def test_segments_take_linear_time():
    falling = [(20 * k, 1.0) for k in range(200_000)]
    assert len(toxicity.segments(falling, 0.1)) == len(falling)
    assert len(toxicity.segments([(2 * k, 1.0) for k in range(200_000)], 0.1)) == 1


def test_segments_are_maximal():
    def sums(x, a, b):
        return sum(x[a : b + 1])

    rng = random.Random(4)
    for _ in range(200):
        x = [rng.choice([3.0, 1.5, -1.0, -1.0, -1.0, -1.0]) for _ in range(rng.randint(1, 30))]
        got = toxicity.segments([(k, v) for k, v in enumerate(x) if v > 0], 1.0)
        best = max((sums(x, a, b) for a in range(len(x)) for b in range(a, len(x))), default=0)
        assert (max((s for *_, s in got), default=0) == pytest.approx(max(best, 0)))
        assert all(s == pytest.approx(sums(x, a, b)) for a, b, s in got)
        assert all(b < c for (_, b, _), (c, _, _) in zip(got, got[1:], strict=False))


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults among random words; many copies of one toxic text."""
    rng = random.Random(5)
    rows = []
    for i in range(900):
        words, toxic = prose(rng, 60).split(), int(i % 6 == 0)
        if toxic:
            words[rng.randrange(60)] = rng.choice(["grumbix", "snarfle", "blorked", "blorking"]) + rng.choice(["", ",", "!"])
        rows.append((i, " ".join(words), toxic))
    rows += [(1000 + k, rows[0][1], 1) for k in range(80)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, x, "e") for i, x, _ in rows] + [(5000 + k, x, "e") for k, x in enumerate(ODD)], "doc_id long, text string, toxic string")
    model = toxicity.learn(docs, labels.where(~toxicity.held_out("doc_id", 5, 0)))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).withColumn("out", toxicity.held_out("doc_id", 5, 0)).collect()}
    unseen = [(got[i].predicted, t) for i, _, t in rows if got[i].out]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen) > 0
    assert all(0 <= got[5000 + k].score < 0.5 for k in range(len(ODD)))
    clean = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert clean == {i for i, r in got.items() if not r.predicted}


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).first().score == 0


def test_benchmark_items_are_found_reordered(spark, monkeypatch):
    rng = random.Random(6)
    items = [prose(rng, 40) for _ in range(30)] + ["too short", None, ""]
    w = items[3].split()
    texts = {1: prose(rng, 300) + " " + items[0].upper() + "\n" + prose(rng, 50), 2: " ".join(w[20:] + ["between"] + w[:20]), 3: prose(rng, 500), 4: " ".join(items[5].split()[:20]), 5: items[7] + " " + items[7], 6: None, 7: "too short"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    for size in (decontaminate.BLOCK_BYTES, 2000):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = {(r.doc_id, r.item_id): (r.coverage, r.n_tiles) for r in decontaminate.contaminated(docs, bench).collect()}
        assert got == {(1, 0): (1.0, 1), (2, 3): (1.0, 2), (5, 7): (1.0, 1), (7, 30): (1.0, 1)}
        assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == {3, 4, 6, 7}


def greedy_tiles(doc: list[str], item: list[str], n: int) -> list[tuple[int, int, int]]:
    """The longest common run of free words, the earliest first, until none of ``n`` words is left."""
    doc, item, found = list(doc), list(item), []
    while True:
        best = (0, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                k = 0
                while d + k < len(doc) and i + k < len(item) and doc[d + k] == item[i + k] is not None:
                    k += 1
                best = max(best, (k, -d, -i))
        length, d, i = best[0], -best[1], -best[2]
        if length < n:
            return found
        found.append((d, i, length))
        doc[d : d + length] = [None] * length
        item[i : i + length] = [None] * length


def test_tiles_equal_brute_force():
    rng = random.Random(9)
    for case in range(150):
        doc, item = ([rng.choice("ab" if case % 2 else "abcdef") for _ in range(rng.randint(5, most))] for most in (50, 30))
        text, index = " ".join(doc), decontaminate.Items([" ".join(item).encode()], 3)
        want = greedy_tiles(doc, item, 3)
        covered = sum(t[2] for t in want)
        got = [*index.held_by(text, 3, 0.0, decontaminate.WordHasher())]
        assert got == ([(0, covered / len(item), covered, len(want))] if want else [])
        assert [*index.held_by(text, 3, 0.8, decontaminate.WordHasher())] == [g for g in got if g[2] >= 0.8 * len(item)]


def test_a_million_repeated_words_are_tiled_quickly():
    index = decontaminate.Items([b"word " * 200, b"word " * 150 + b"other " + b"word " * 40], 5)
    began = time.monotonic()
    found = {i: (matched, n) for i, _, matched, n in index.held_by("word " * 1_000_000, 5, 0.8, decontaminate.WordHasher())}
    assert found == {0: (200, 1), 1: (190, 2)} and time.monotonic() - began < 30


def test_decontamination_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert decontaminate.contaminated(docs.limit(0), bench).count() == decontaminate.contaminated(docs, bench.limit(0)).count() == 0
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == 1


def test_leaks_in_accented_capitals_are_found(spark):
    item = "où était la forêt près de l'île où naît l'été"
    docs = spark.createDataFrame([(1, f"TITRE!! {item.upper()} FIN"), (2, "où était la forêt, dit-il")], "doc_id long, text string")
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert [(r.doc_id, r.coverage) for r in decontaminate.contaminated(docs, bench).collect()] == [(1, 1.0)]
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()] == [2]


def test_url_rules_and_reputation(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "bad.com", "/x/"), Rule("allow", "good.com", "/x/")]
    urls = [None, "", "no-scheme/x", "http://A.Example.ORG/es/1?q#f", "http://example.org", "http://notexample.org/es/", "ftp://h.net?x://y/", "http://k.net/a#b"]
    urls += [f"http://www.bad.com/x/{k}" for k in range(200)] + [f"http://www.good.com/x/{k}" for k in range(200)] + ["http://www.bad.com/other", "http://www.good.com/other"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [tuple(r[1:5]) for r in sorted(reputation.judge_urls(pages, rules).collect())]
    assert got[:3] == [("", "", None, "allow")] * 3
    assert got[3:8] == [("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "", None, "allow"), ("notexample.org", "/es/", "org/", "allow"), ("h.net", "", None, "allow"), ("k.net", "/a", None, "allow")]
    assert got[-2][2:] == (None, "block") and got[-1][2:] == (None, "allow")
    assert reputation.judge_urls(pages.limit(0), rules).count() == 0
