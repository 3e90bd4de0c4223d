"""Benchmark decontamination by greedy string tiling.

A document is compared with a test item if they share a seed, a run of ``min_words`` words. From
the seeds the longest common runs are marked one after the other, never using a word of either text
twice, until none of ``min_words`` is left. The share of the item's words under these tiles tells
how much of it the document holds, also when sentences were reordered. Runs are found by a running
Karp-Rabin hash over word hashes of 64 bits.

The test items travel to the documents, in blocks of bounded size; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from catalink.llm.words import BASE, WordHasher, blocks, mix, powers

#: Bytes of test items that are sent to the workers at once.
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22


def _up(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash's base."""
    return _powers_of(BASE, 1 << n.bit_length())[:n]


def _down(n: int) -> np.ndarray:
    return _powers_of(pow(BASE, -1, 1 << 64), 1 << n.bit_length())[:n]


@lru_cache(maxsize=64)
def _powers_of(base: int, n: int) -> np.ndarray:
    return powers(base, n)


def running_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``n`` words."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + words[k : k + len(out)]
    return mix(out)


def _windows(at: np.ndarray, seed: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all runs of ``length`` neighbouring seeds; ``at`` rises."""
    n = max(0, len(at) - length + 1)
    whole = at[length - 1 :] - at[:n] == length - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(seed * _up(len(seed)))])
    return at[:n][whole], mix(((sums[length:] - sums[:n]) * _down(n))[whole])


def tiles(at_doc: np.ndarray, seed_doc: np.ndarray, at_item: np.ndarray, seed_item: np.ndarray, n: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from the places and hashes of the runs of ``n`` words of two texts: (doc, item, length) each.

    The longest common run is found by halving: where one of some length exists, so does a shorter one.
    Its words are then taken out of both texts. Time and memory grow with the number of places, not of pairs.
    """
    found, most = [], min(len(at_doc), len(at_item))
    while len(at_doc) and len(at_item):
        low, high = 0, min(most, len(at_doc), len(at_item))
        while low < high:
            middle = (low + high + 1) // 2
            common = np.isin(_windows(at_item, seed_item, middle)[1], _windows(at_doc, seed_doc, middle)[1]).any()
            low, high = (middle, high) if common else (low, middle - 1)
        if not low:
            break
        most, length = low, low + n - 1
        doc, doc_hash = _windows(at_doc, seed_doc, low)
        item, item_hash = _windows(at_item, seed_item, low)
        places: dict[int, list[int]] = {}
        for i, h in zip(item[::-1].tolist(), item_hash[::-1].tolist(), strict=True):
            places.setdefault(h, []).append(i)
        hit = np.isin(doc_hash, item_hash)
        taken, free, new = set(), 0, []
        for d, h in zip(doc[hit].tolist(), doc_hash[hit].tolist(), strict=True):
            if d < free or h not in places:
                continue
            left = places[h]
            while left and (left[-1] in taken or left[-1] + length - 1 in taken):
                left.pop()
            if not left:
                del places[h]
                if not places:
                    break
                continue
            i = left.pop()
            new.append((d, i, length))
            taken.update(range(i, i + length))
            free = d + length
        found += new
        at_doc, seed_doc = _without(at_doc, seed_doc, [d for d, _, _ in new], length, n)
        at_item, seed_item = _without(at_item, seed_item, sorted(i for _, i, _ in new), length, n)
    return found


def _without(at: np.ndarray, seed: np.ndarray, starts: list[int], length: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``n`` words that share no word with the tiles at ``starts``."""
    low, high = np.searchsorted(at, np.array(starts) - n + 1), np.searchsorted(at, np.array(starts) + length)
    change = np.zeros(len(at) + 1, np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, high, -1)
    free = np.cumsum(change[:-1]) == 0
    return at[free], seed[free]


def _bytes(text: str | None) -> bytes:
    """A text as bytes in lower case, accented letters included."""
    return (text or "").lower().encode("utf-8", "replace")


class Items:
    """Test items with an index from seeds to their places. Items of fewer than ``n`` words are one seed each."""

    def __init__(self, texts: list[bytes], n: int):
        hasher = WordHasher()
        words = [np.concatenate([hasher(x)[0] for x in blocks(t)]) for t in texts]
        self.n_words = np.array([len(w) for w in words])
        self.short: dict[int, dict[int, list[int]]] = {}
        for k, w in enumerate(words):
            if 0 < len(w) < n:
                self.short.setdefault(len(w), {}).setdefault(int(running_hashes(w, len(w))[0]), []).append(k)
        seeds = [running_hashes(w, n) for w in words]
        self.begin = np.cumsum([0, *map(len, seeds)])
        self.seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        pairs = np.unique(np.rec.fromarrays([self.seeds, np.repeat(np.arange(len(texts)), [len(s) for s in seeds])]))
        self.seed, self.item = np.ascontiguousarray(pairs.f0), np.ascontiguousarray(pairs.f1)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.seed >> np.uint64(64 - _FILTER_BITS)] = True

    def held_by(self, text: str | None, n: int, least: float, hasher: WordHasher, short: bool = False) -> Iterator[tuple[int, float, int, int]]:
        """Items of which a text holds at least the share ``least``: (item, share, words, tiles)."""
        positions, seeds, before, base, whole = [], [], np.zeros(0, np.uint64), 0, set()
        for part in blocks(_bytes(text)):
            words = np.concatenate([before, hasher(part)[0]])
            hashes = running_hashes(words, n)
            hit = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
            positions.append(hit + base)
            seeds.append(hashes[hit])
            for size, known in self.short.items() if short else ():
                whole.update(known.keys() & np.unique(running_hashes(words, size)).tolist())
            before = words[len(hashes) :]
            base += len(hashes)
        for size, known in self.short.items() if whole else ():
            yield from ((item, 1.0, size, 1) for h in known.keys() & whole for item in known[h])
        seed, position = np.concatenate(seeds), np.concatenate(positions)
        if not len(seed):
            return
        low = np.searchsorted(self.seed, seed)
        real = self.seed[np.minimum(low, len(self.seed) - 1)] == seed
        if not real.any():
            return
        seed, position = seed[real], position[real]
        distinct = np.unique(seed)
        low, high = np.searchsorted(self.seed, distinct, "left"), np.searchsorted(self.seed, distinct, "right")
        for item in np.unique(np.concatenate([self.item[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)])).tolist():
            own = self.seeds[self.begin[item] : self.begin[item + 1]]
            at_item, size = np.flatnonzero(np.isin(own, distinct)), int(self.n_words[item])
            # tiles can't cover more than the words of all shared seeds
            if n + np.minimum(np.diff(at_item), n).sum() < least * size:
                continue
            there = np.isin(seed, own)
            cover = tiles(position[there], seed[there], at_item, own[at_item], n)
            matched = sum(x[2] for x in cover)
            if matched >= least * size:
                yield item, matched / size, matched, len(cover)


def _item_blocks(items: DataFrame, item_id: str, item_text: str, min_words: int) -> Iterator[Broadcast]:
    """The test items in blocks of about ``BLOCK_BYTES``: broadcast pairs (ids, index)."""
    tests = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // BLOCK_BYTES + 1
    for block in range(n):
        held = tests.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block).collect()
        yield items.sparkSession.sparkContext.broadcast(([r.item for r in held], Items([_bytes(r.text) for r in held], min_words)))


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text", min_words: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``min_coverage``.

    Returns the two ids, ``coverage`` (share of the item's words under tiles), ``matched_words`` and
    ``n_tiles``. White space and the case of letters don't count. Items of fewer than ``min_words`` words
    are held by texts in which all their words follow each other. NULL and empty texts match nothing. Repeated rows of either table give repeated pairs. Other
    columns are not read.
    """
    item_type = items.schema[item_id].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"doc {docs.schema[id_col].dataType.simpleString()}, item {item_type.simpleString()}, coverage double, matched_words bigint, n_tiles bigint"
    types = [to_arrow_type(item_type), pa.float64(), pa.int64(), pa.int64()]

    def scan(sent: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, index = sent.value
            hasher = WordHasher()
            for b in batches:
                found = [(k, ids[i], *cover) for k, t in enumerate(b.column(1)) for i, *cover in index.held_by(t.as_py(), min_words, min_coverage, hasher, short=True)]
                row, *rest = zip(*found, strict=True) if found else [[]] * 5
                columns = [b.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, t) for x, t in zip(rest, types, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "item", "coverage", "matched_words", "n_tiles"])

        return rows.mapInArrow(run, schema)

    found = reduce(DataFrame.unionByName, map(scan, _item_blocks(items, item_id, item_text, min_words)))
    return found.withColumnsRenamed({"doc": id_col, "item": item_id})


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", min_words: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """The documents that hold ``min_coverage`` of no test item, with all their columns.

    Items of fewer than ``min_words`` words don't count here: ordinary texts hold a few common words too.
    Documents with a NULL or empty text stay, and repeated rows stay or go alike.
    """
    at = docs.columns.index(text_col)

    def without(rows: DataFrame, sent: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            for b in batches:
                clean = [next(sent.value[1].held_by(t.as_py(), min_words, min_coverage, hasher), None) is None for t in b.column(at)]
                yield b.filter(pa.array(clean, pa.bool_()))

        return rows.mapInArrow(run, rows.schema)

    return reduce(without, _item_blocks(items, item_id, item_text, min_words), docs)
