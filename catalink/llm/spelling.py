"""Grouping of words that differ by one letter under their most frequent spelling.

One inserted or deleted letter changes one of a word's letter counts by one, a replaced letter two of
them. So words one edit apart lie within a distance (sum of differences) of 2 as vectors of letter
counts. K-d trees over these vectors find all words within that distance: boxes that are too far
away are skipped whole. Pairs found are then compared letter by letter.

The upper levels of the trees, one tree per word length, are chosen from a bounded sample. They deal
the words into cells; each word is sent to the cells that its neighbours may lie in, and each cell
is searched with a k-d tree of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.words import blocks
from catalink.session import ensure_checkpoint_dir

#: Letters of a word, after A-Z were read as lower case.
LETTERS = "a-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
COUNTED = 250_000
#: About as many words are searched in one task, and the number of sampled words that decide so.
CELL, SAMPLE = 20_000, 50_000
#: Words in a leaf of a tree, and letters that are compared at a time.
LEAF, COMPARED = 64, 1 << 24

# the dimension of each letter: a-z have one each, all others share six
_dimension = np.zeros(256, np.int64)
_dimension[97:123] = np.arange(26)
_dimension[192:] = 26 + np.arange(64) % 6
DIMENSIONS = 32
ANY = (1 << 2 * DIMENSIONS) - 1


def count_words(docs: DataFrame, shortest: int, text_col: str = "text") -> DataFrame:
    """How often each word of at least ``shortest`` letters occurs in all texts, as (word, n)."""
    find = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for b in batches:
            for value in b.column(0):
                for block in blocks(value.as_py() or b""):
                    counts.update(find(block.lower().decode("utf-8", "replace")))
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(tally, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """Words of equal length, one row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """Each word's vector of letter counts in 64 bits: per dimension one bit for a first letter and one
    for a second. Further letters don't count, which only brings words closer together."""
    at = _dimension[letters] + DIMENSIONS * np.arange(len(letters))[:, None]
    counts = np.bincount(at.ravel(), minlength=DIMENSIONS * len(letters)).reshape(-1, DIMENSIONS)
    return np.packbits(np.hstack([counts > 0, counts > 1]), axis=1).view(np.uint64).ravel()


@dataclass
class Box:
    """A node of a k-d tree: the bounds of its points, and its two halves or its points."""

    low: int
    high: int
    rows: np.ndarray
    halves: tuple[Box, ...] = ()
    cell: int = 0
    parts: int = 1


def grow(points: np.ndarray, rows: np.ndarray, capacity: int, low: int | None = None, high: int = ANY) -> Box:
    """A k-d tree with at most ``capacity`` points in a leaf, unless they are all equal.

    With bounds, boxes fill them without gaps, for points that come later; without, they are tight.
    """
    here = points[rows]
    tight = low is None
    box = Box(int(np.bitwise_and.reduce(here)), int(np.bitwise_or.reduce(here)), rows) if tight else Box(low, high, rows)
    if len(rows) > capacity:
        # the count of one letter that divides the points most evenly
        bits = np.unpackbits(here.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        bit = 1 << int(np.abs(2 * bits - len(rows)).argmin())
        more = here & np.uint64(bit) != 0
        if more.any() and not more.all():
            bounds = ((), ()) if tight else ((low, high & ~bit), (low | bit, high))
            box.halves = tuple(grow(points, side, capacity, *b) for side, b in zip((rows[~more], rows[more]), bounds, strict=True))
    return box


def leaves(box: Box) -> Iterator[Box]:
    """The boxes that are not divided further."""
    if not box.halves:
        yield box
    for half in box.halves:
        yield from leaves(half)


def within(box: Box, points: np.ndarray, rows: np.ndarray, distance: int) -> Iterator[tuple[Box, np.ndarray]]:
    """The leaves within ``distance`` of any of the points ``rows``, each with those points."""
    here = points[rows]
    # letters that the box has and the point lacks, and the other way round
    away = np.bitwise_count(np.uint64(box.low) & ~here) + np.bitwise_count(here & np.uint64(ANY ^ box.high))
    rows = rows[away <= distance]
    if len(rows) and not box.halves:
        yield box, rows
    for half in box.halves if len(rows) else ():
        yield from within(half, points, rows, distance)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter, or by one more letter in ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead = np.cumprod(a == b[:, :-1], axis=1, dtype=np.uint8).sum(1, dtype=np.int64)
    behind = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1, dtype=np.uint8).sum(1, dtype=np.int64)
    return ahead + behind >= a.shape[1]


def near_words(asked: list[str], known: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs one edit apart, as places in both lists.

    The words of each list are equally long, and the known ones as long as the asked ones or one longer.
    """
    a, b = _letters(asked), _letters(known)
    points, others = _letter_counts(a), _letter_counts(b)
    distance = 2 if a.shape[1] == b.shape[1] else 1
    found = []
    for box, rows in within(grow(others, np.arange(len(b)), LEAF), points, np.arange(len(a)), distance):
        step = COMPARED // (len(box.rows) * b.shape[1]) + 1
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            i, j = np.nonzero(np.bitwise_count(points[some, None] ^ others[box.rows]) <= distance)
            i, j = some[i], box.rows[j]
            right = _one_edit(a[i], b[j])
            found.append((i[right], j[right]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _cells(words: DataFrame) -> dict[int, Box]:
    """Per word length the upper levels of its tree; leaves are numbered and know how many parts to
    deal their words into, for words that differ only in the order of letters."""
    total = words.count()
    sample = [r["word"] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(total // SAMPLE + 1)) == 0).select("word").collect()]
    capacity = max(1, CELL * len(sample) // max(total, 1))
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    trees = {}
    for length, some in by_length.items():
        trees[length] = grow(_letter_counts(_letters(some)), np.arange(len(some)), capacity, 0)
        for n, leaf in enumerate(leaves(trees[length])):
            leaf.cell, leaf.parts, leaf.rows = n, len(leaf.rows) // capacity + 1, leaf.rows[:0]
    return trees


def _near_pairs(words: DataFrame) -> DataFrame:
    """Every word with each of its near words and how often that occurs: (word, near, n)."""
    shared = words.sparkSession.sparkContext.broadcast(_cells(words))
    whole = Box(0, ANY, np.zeros(0, np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(0).to_pylist()
            lengths = np.array([len(w) for w in texts])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                points = _letter_counts(_letters([texts[k] for k in rows]))
                # a word is looked up among words as long as itself and one longer; distance 0 is its own cell
                for longer, distance, known in ((0, 0, True), (0, 2, False), (1, 1, False)):
                    for box, some in within(shared.value.get(int(length) + longer, whole), points, np.arange(len(rows)), distance):
                        # known words lie in one part of their cell, the others are compared with all parts
                        part = np.tile(np.arange(box.parts), len(some)) if not known else some % box.parts
                        some = rows[some] if known else np.repeat(rows[some], box.parts)
                        keys = [pa.array(np.full(len(some), x, np.int32)) for x in (length + longer, box.cell)]
                        columns = [*keys, pa.array(part.astype(np.int32)), pa.array(np.full(len(some), known)), *(c.take(pa.array(some)) for c in b.columns)]
                        yield pa.RecordBatch.from_arrays(columns, ["length", "cell", "part", "known", "word", "n"])

    def search(key: tuple, table: pa.Table) -> pa.Table:
        known, length = table.column("known").to_numpy(), key[0].as_py()
        texts, n = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
        size = np.array([len(w) for w in texts])
        home, pairs = np.flatnonzero(known), [(np.zeros(0, np.int64),) * 2]
        for shorter in (0, 1):
            asked = np.flatnonzero(~known & (size == length - shorter))
            if len(asked) and len(home):
                i, j = near_words(texts[asked].tolist(), texts[home].tolist())
                pairs.append((asked[i], home[j]))
                # words of one length are asked for both ways
                pairs += [(home[j], asked[i])] * shorter
        i, j = (np.concatenate(x) for x in zip(*pairs, strict=True))
        return pa.table([pa.array(texts[i], pa.string()), pa.array(texts[j], pa.string()), pa.array(n[j])], names=["word", "near", "n"])

    dealt = words.mapInArrow(deal, "length int, cell int, part int, known boolean, word string, n bigint")
    return dealt.groupBy("length", "cell", "part").applyInArrow(search, "word string, near string, n bigint")


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: the last word that forms lead to.

    Each round doubles the steps taken. Every step leads to a much more frequent word, so a few rounds do."""
    chains = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        chains = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return chains


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """All words of at least ``shortest`` letters that occur ``least`` times, with their usual spelling.

    A word is a longest stretch of Latin letters, with A-Z read as lower case. Two words are near if
    one inserted, deleted or replaced letter turns one into the other. A word's ``form`` is its most
    frequent near word (of equally frequent ones the first in code-point order), if that occurs at
    least ``ratio`` times (2 or more) as often; else NULL. ``root`` is the word at the end of its
    forms, or the word itself. Also returns ``n`` (occurrences), ``n_near`` (near words) and
    ``form_n``. NULL and empty texts have no words; repeated rows count again; an empty table gives none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, shortest, text_col).where(F.col("n") >= least).checkpoint()
    best = F.min_by(F.struct("near", "n"), F.struct(-F.col("n"), "near"))
    near = _near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.col("best.n") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = _follow(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
