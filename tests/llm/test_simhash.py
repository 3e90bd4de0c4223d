"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from catalink.llm import simhash, words


def plain_fingerprint(text: str | None, shingle: int = 4) -> int:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(tokens[i : i + shingle]) for i in range(max(1, len(tokens) - shingle + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if group[b] < group[a] and (fps[a] ^ fps[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


def test_keys_meet_within_the_distance():
    rng = random.Random(5)
    for max_bits in (0, 1, 3, 4, 5):
        a = [rng.getrandbits(64) for _ in range(3000)]
        b = [x ^ sum(1 << k for k in rng.sample(range(64), max_bits)) for x in a]
        ka, kb = (simhash.match_keys(np.array(x, np.uint64), max_bits) for x in (a, b))
        assert all(set(x[x >= 0]) & set(y[y >= 0]) for x, y in zip(ka, kb, strict=True))


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 40)) for _ in range(150)) for _ in range(25)]
    texts = [None, "", " \n\t", "One", "one", "two words", "a b c d", "É a\x0bb\x0cc d e F g"]
    for b in base:
        texts += [b, b.upper()]
        for _ in range(6):
            w = b.split()
            for _ in range(rng.randint(1, 4)):
                w[rng.randrange(len(w))] = "new"
            texts.append("  ".join(w))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string").repartition(3)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    fps = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == fps
    assert {i: r.component_id for i, r in got.items()} == plain_groups(fps, 4)


def test_cloud_of_near_fingerprints_stays_one_group(spark):
    """Many fingerprints around a common one, with chains that lead away from it."""
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    fps = {centre ^ sum(1 << k for k in rng.sample(range(24), rng.randint(0, 9))) for _ in range(400)}
    fps |= {rng.getrandbits(64) for _ in range(50)}
    signed = {x - (1 << 64) if x >> 63 else x for x in fps}
    df = spark.createDataFrame([(x,) for x in signed], "fp long")
    got = {r.fp: r.component for r in simhash.fingerprint_components(df, 4).collect()}
    want = plain_groups({x: x & (1 << 64) - 1 for x in signed}, 4)
    assert {x: got.get(x, x) for x in signed} == want


def test_long_text_read_in_blocks(monkeypatch):
    text = " ".join(f"w{i * i % 97}" for i in range(5000))
    monkeypatch.setattr(simhash, "blocks", lambda data: words.blocks(data, 50))
    assert simhash.fingerprint(text.encode(), 4) == plain_fingerprint(text)


def test_empty_table_repeated_rows_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (9, "c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(rows).collect()) == [(0, 7), (7, 7), (7, 7), (9, 9)]


def test_distance_out_of_range(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), max_bits=6)
