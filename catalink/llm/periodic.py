"""Repeated stretches of words, found by recompression.

A run is a stretch of words that repeats with some period. If it holds two periods, then some
position that is a multiple of the period lies in it with its match one period later. So every run
is met on the grid 0, p, 2p, ... of its period p; all grids together have about n log n positions.

How far a match extends is read from a grammar of the texts. Recompression builds it in rounds: each
replaces stretches of one equal symbol by a symbol with a count, then pairs of neighbours by one
symbol. Equal stretches are replaced alike except at their ends, so an extension takes a few
comparisons per round, however long it is.

Many texts are handled together: each ends in a symbol of its own, which stops all extensions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.words import mix

#: Words of short texts that are handled together.
BATCH_WORDS = 1_000_000
#: About as many matches are extended together.
MATCHES = 1 << 20


@dataclass
class Round:
    """One round's symbols and how they are grouped into those of the next round."""

    symbols: np.ndarray
    #: Per symbol the group that it belongs to; per group its first symbol, and the end of the last.
    group: np.ndarray
    first: np.ndarray

    def mirrored(self) -> Round:
        """The same round read from right to left."""
        n, groups = len(self.symbols), len(self.first) - 1
        return Round(self.symbols[::-1], groups - 1 - self.group[::-1], n - self.first[::-1])


def _blocks(symbols: np.ndarray) -> np.ndarray:
    """Starts of the stretches of one equal symbol."""
    return np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))


def _pairs(symbols: np.ndarray, nth: int) -> np.ndarray:
    """Starts of pairs and single symbols: a symbol of one half of the alphabet takes in a following
    one of the other half. The halves change from round to round."""
    right = mix(symbols.astype(np.uint64) + np.uint64(nth << 40)) & np.uint64(1) == 1
    taken = np.zeros(len(symbols), bool)
    taken[1:] = right[1:] & ~right[:-1]
    return np.flatnonzero(~taken)


def compress(symbols: np.ndarray) -> list[Round]:
    """The rounds of the grammar, from single words upwards. The last symbol must occur only once."""
    rounds, fresh, idle = [], int(symbols.max()) + 1, 0
    while len(symbols) > 1 and idle < 8:
        start = _pairs(symbols, len(rounds)) if len(rounds) % 2 else _blocks(symbols)
        first = np.append(start, len(symbols))
        size = np.diff(first)
        group = np.repeat(np.arange(len(start)), size)
        rounds.append(Round(symbols, group, first))
        merged = np.flatnonzero(size > 1)
        idle = 0 if len(merged) else idle + 1
        above = symbols[start]
        # a merged group is known by its first symbol and its length, or by its two symbols
        second = size[merged] if len(rounds) % 2 else symbols[start[merged] + 1]
        order = np.lexsort((second, above[merged]))
        a, b = above[merged][order], second[order]
        new = np.concatenate([[0], np.cumsum((a[1:] != a[:-1]) | (b[1:] != b[:-1]))]) if len(a) else order
        above[merged[order]] = fresh + new
        fresh += int(new[-1]) + 1 if len(a) else 0
        symbols = above
    rounds.append(Round(symbols, np.arange(len(symbols)), np.arange(len(symbols) + 1)))
    return rounds


def extensions(rounds: list[Round], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and from ``b`` onwards are equal, for arrays of word positions."""
    start, a, b = a, a.copy(), b.copy()
    top, live = np.zeros(len(a), np.int64), np.arange(len(a))

    def advance(r: Round, rows: np.ndarray, whole: bool) -> np.ndarray:
        """Pass equal symbols, of ``rows`` that don't both stand at the start of a group; which did?"""
        x, y = a[rows], b[rows]
        gx, gy = r.group[x], r.group[y]
        same = r.symbols[x] == r.symbols[y]
        if not whole:
            same &= (r.first[gx] != x) | (r.first[gy] != y)
        # within a stretch of equal symbols all that both sides still have is passed at once
        left, right = r.first[gx + 1] - x, r.first[gy + 1] - y
        equal = same & (r.symbols[r.first[gx + 1] - 1] == r.symbols[x]) & (r.symbols[r.first[gy + 1] - 1] == r.symbols[y])
        step = np.where(equal, np.minimum(left, right), same)
        a[rows], b[rows] = x + step, y + step
        return rows[same]

    for n, r in enumerate(rounds[:-1]):
        moving = live
        while len(moving):
            moving = advance(r, moving, False)
        x, y = a[live], b[live]
        up = (r.first[r.group[x]] == x) & (r.first[r.group[y]] == y)
        top[live] = n
        live = live[up]
        a[live], b[live] = r.group[a[live]], r.group[b[live]]
    top[live] = len(rounds) - 1
    for n in range(len(rounds) - 1, -1, -1):
        moving = np.flatnonzero(top >= n)
        above = moving[top[moving] > n]
        a[above], b[above] = rounds[n].first[a[above]], rounds[n].first[b[above]]
        while len(moving):
            moving = advance(rounds[n], moving, True)
    return a - start


def _grid_matches(words: np.ndarray, lengths: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions on the grid of each period that match one period later, as does a neighbour, with
    their periods. They come in parts of bounded size."""
    ends = np.cumsum(lengths)
    longest = int(lengths[0]) // 2
    # texts without room for two periods come last
    room = ends[np.searchsorted(-lengths, -2 * np.arange(1, longest + 1), "right") - 1]
    found, periods, size = [], [], 0
    for p in range(1, longest + 1):
        at = np.flatnonzero(words[0 : room[p - 1] - p : p] == words[p : room[p - 1] : p]) * p
        if len(at) and max(shortest - p, p) > 1:
            at = at[(words[at + 1] == words[at + 1 + p]) | (words[at - 1] == words[at - 1 + p])]
        if len(at):
            found.append(at)
            periods.append(np.full(len(at), p))
            size += len(at)
        if size > MATCHES or (found and p == longest):
            yield np.concatenate(found), np.concatenate(periods)
            found, periods, size = [], [], 0


def find_runs(words: np.ndarray, lengths: np.ndarray, shortest: int) -> np.ndarray:
    """All runs (start, end, period) of at least ``shortest`` words and two periods, by start and period.

    ``words`` holds the texts one after another, longest first. A number of its own stands before
    each, which counts in its length, and after the last one.
    """
    runs, rounds, last = np.zeros((0, 3), np.int64), None, len(words) - 1
    for at, period in _grid_matches(words, lengths, shortest):
        rounds = rounds or compress(words)
        mirrored = [r.mirrored() for r in rounds]
        end = at + period + extensions(rounds, at, at + period)
        start = at - extensions(mirrored, last - at + 1, last - at - period + 1)
        new = np.stack([start, end, period], axis=1)[end - start >= np.maximum(shortest, 2 * period)]
        runs = np.concatenate([runs, new])
        # each stretch has one run, that of its smallest period
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _texts_runs(texts: list[list[bytes]], shortest: int) -> Iterator[tuple[int, np.ndarray]]:
    """The runs of each text that has any, as (start, length, period) within it."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    numbers = defaultdict(count(len(texts) + 1).__next__)
    words = []
    for n, k in enumerate(order):
        words.append(n)
        words.extend(map(numbers.__getitem__, texts[k]))
    words.append(len(texts))
    lengths = np.array([len(texts[k]) + 1 for k in order])
    runs = find_runs(np.array(words), lengths, shortest)
    begins = np.cumsum(lengths) - lengths
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs = np.stack([runs[:, 0] - begins[owner] - 1, runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    for part in np.split(np.arange(len(runs)), np.flatnonzero(np.diff(owner)) + 1):
        if len(part):
            yield order[owner[part[0]]], runs[part]


def _collapsed(text: list[bytes], runs: np.ndarray) -> bytes:
    """The text with only the first period of each run."""
    covered = np.zeros(len(text) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([text[k] for k in np.flatnonzero(np.cumsum(covered[:-1]) == 0)])


def periodic_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its runs of repeated words and its text without the repetitions.

    A run has at least ``shortest`` words and two periods, and can't be extended. Returns the id,
    ``runs`` (start, length and smallest period in words, by start and period) and ``collapsed``: all
    words but those that a run holds after its first period, joined by single spaces. NULL, empty and
    wordless texts have no runs and an empty collapsed text. Repeated rows stay apart. Words are
    separated by ASCII white space; case matters. Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def found(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs, collapsed = [[]] * len(texts), [None] * len(texts)
        for k, each in _texts_runs(texts, shortest):
            runs[k], collapsed[k] = [dict(zip(("start", "length", "period"), r, strict=True)) for r in each.tolist()], _collapsed(texts[k], each)
        plain = [b" ".join(t) if c is None else c for t, c in zip(texts, collapsed, strict=True)]
        return pa.RecordBatch.from_arrays([ids, pa.array(runs, item), pa.array(plain, pa.binary()).view(pa.string())], ["id", "runs", "collapsed"])

    item = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, begin, size = [], 0, 0
            for k, value in enumerate(b.column(1)):
                texts.append((value.as_py() or b"").split())
                size += len(texts[-1])
                if size >= BATCH_WORDS:
                    yield found(b.column(0).slice(begin, len(texts)), texts)
                    texts, begin, size = [], k + 1, 0
            if texts:
                yield found(b.column(0).slice(begin, len(texts)), texts)

    schema = f"id {kind}, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
