"""An interpolated modified Kneser-Ney trigram model over word hashes.

Word triples are counted per task, sent to shards as sorted arrays and merged there. Each shard is
written as files of sorted 64-bit hashes with their counts to the folder that all executors share;
workers map these files into memory and look texts up in them. So neither the driver nor a worker's
heap ever holds the model, and tables grow with the corpus.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.words import BASE, WordHasher, blocks, mix
from catalink.session import work_dir

BEGIN, END = np.uint64(1), np.uint64(2)
#: Bits of a word's number among the words that are counted at once.
BITS = 21
#: Tokens that are counted at once, and about how many training tokens a shard is made of.
CHUNK = (1 << BITS) - 4
#: Tokens that are scored at once.
SCORED = 1 << 18

def _tokens(text: bytes, hasher: WordHasher) -> np.ndarray:
    """Word hashes of a text, A-Z in lower case, with the mark of its end."""
    return np.concatenate([*(hasher(b)[0] for b in blocks(text)), [END]]).astype(np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch], text: int, most: int) -> Iterator[tuple[list[tuple[int, int]], list[pa.RecordBatch], np.ndarray, np.ndarray]]:
    """Tokens of many texts together: (their places, the batches, tokens, text lengths in tokens)."""
    hasher, held, places, tokens, size = WordHasher(), [], [], [], 0
    for b in batches:
        held.append(b)
        for k, value in enumerate(b.column(text)):
            found = _tokens(value.as_py() or b"", hasher)
            places.append((len(held) - 1, k))
            tokens.append(found)
            size += len(found)
            if size >= most:
                yield places, held, np.concatenate(tokens), np.array([*map(len, tokens)])
                held, places, tokens, size = [b], [], [], 0
    if places:
        yield places, held, np.concatenate(tokens), np.array([*map(len, tokens)])


def _previous(lengths: np.ndarray) -> np.ndarray:
    """The place of the token before each token; the place after all tokens stands for a text's begin."""
    out = np.arange(-1, lengths.sum())
    out[np.cumsum(lengths) - lengths] = out[-1] = len(out) - 1
    return out


def _shard(key: np.ndarray, shards: int) -> np.ndarray:
    """Each shard has a range of the keys."""
    return ((key >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(BASE) + word)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys in sorted arrays."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _cuts(x: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The runs of a sorted array as (value, start, end)."""
    at = np.append(_runs(x), len(x))
    return ((int(x[a]), a, b) for a, b in zip(at, at[1:], strict=False))


def _packed(keys: np.ndarray, *arrays: np.ndarray) -> bytes:
    """Ascending keys and other arrays as one compressed Arrow message.

    Keys are sent as differences, and bytes of the same weight stand together: both compress better.
    """
    sink = pa.BufferOutputStream()
    raw = [np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in (np.diff(keys, prepend=np.uint64(0)), *arrays)]
    batch = pa.RecordBatch.from_arrays([pa.array([a], pa.large_binary()) for a in raw], [str(k) for k in range(len(raw))])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(blob: bytes, *types: str) -> list[np.ndarray]:
    row = pa.ipc.open_stream(blob).read_next_batch()
    raw = [np.frombuffer(row.column(k)[0].as_py(), np.uint8).reshape(np.dtype(t).itemsize, -1) for k, t in enumerate(types)]
    keys, *arrays = [np.ascontiguousarray(x.T).view(t)[:, 0] for x, t in zip(raw, types, strict=True)]
    return [np.cumsum(keys, dtype=np.uint64), *arrays]


def _sums(order: np.ndarray, at: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    return [np.add.reduceat(v[order].astype(np.int64), at) for v in values]


def _kinds(times: np.ndarray) -> tuple[np.ndarray, ...]:
    """What a context keeps of its followers: how often they occur, and which do once, twice and more."""
    return times, times == 1, times == 2, times > 2


def _write(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays of 8-byte numbers, after their lengths, to a new file of the shared folder and return its address."""
    store, path = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.bin"
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        for a in (np.array([x.size for x in arrays]), *arrays):
            out.write(np.ascontiguousarray(a).tobytes())
    return f"{folder}/{name}"


def _mapped(address: str, *kinds: str) -> list[np.ndarray]:
    """Map a file of the shared folder into memory; files of remote stores are first copied to a
    local file, which has no name and so vanishes with the worker."""
    store, path = fs.FileSystem.from_uri(address)
    if isinstance(store, fs.LocalFileSystem):
        whole = np.memmap(path, "i8", "r")
    else:
        with tempfile.TemporaryFile() as own, store.open_input_stream(path) as source:
            while part := source.read(1 << 24):
                own.write(part)
            own.flush()
            whole = np.memmap(os.fdopen(os.dup(own.fileno()), "rb"), "i8", "r")
    whole = whole.view(np.ndarray)
    ends = len(kinds) + np.cumsum(whole[: len(kinds)])
    return [whole[end - n : end].view(t) for end, n, t in zip(ends, whole, kinds, strict=False)]


def _of_counts(x: np.ndarray) -> list[int]:
    return [int((x == k).sum()) for k in (1, 2, 3, 4)]


#: The context of a text's first word.
NOTHING = _pair(np.array([BEGIN]), np.array([BEGIN]))[0]


class Model(NamedTuple):
    """Files of the tables by shard, totals and discounts.

    ``joined`` counts different pairs, ``joined_words`` the words that follow one, two and more others.
    """

    counts: dict[int, str]
    contexts: dict[int, str]
    words: dict[int, str]
    tokens: int
    distinct: int
    joined: int
    discounts: tuple[float, ...]
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    joined_words: tuple[int, int, int]
    shards: int


def _discounts(n: np.ndarray) -> tuple[float, ...]:
    """The three modified Kneser-Ney discounts from how many entries have the counts 1 to 4."""
    if min(n[:2]) <= 0:
        return 0.0, 0.5, 0.5, 0.5
    y = n[0] / (n[0] + 2 * n[1])
    raw = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else 0.5 * k for k in (1, 2, 3)]
    return 0.0, *(float(min(max(x, 0.05), k - 0.05)) for k, x in enumerate(raw, 1))


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all texts and write the model's tables below the session's shared folder.

    NULL texts count as empty; a text without words still has its end. Without any row, every word
    is as unlikely as another.
    """
    folder = work_dir(docs.sparkSession, "ngrams")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    shards = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * CHUNK) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, mask = np.uint64(BITS), np.uint64((1 << BITS) - 1)
        for _, _, tokens, lengths in _chunks(batches, 0, CHUNK * 15 // 16):
            tokens, previous = np.append(tokens, BEGIN), _previous(lengths)
            for start in range(0, len(tokens) - 1, CHUNK):
                low, end = max(0, start - 2), min(start + CHUNK, len(tokens) - 1)
                names, number = np.unique(np.append(tokens[low:end], BEGIN), return_inverse=True)
                place = np.arange(start, end)
                before = previous[place]
                word, before, first = (number[np.minimum(x - low, end - low)].astype(np.uint64) for x in (place, before, previous[before]))
                key = np.sort(before << (bits + bits) | word << bits | first)
                at = _runs(key)
                times, key = np.diff(np.append(at, len(key))).astype(np.uint32), key[at]
                before, word, first = key >> (bits + bits), key >> bits & mask, key & mask
                shard = _shard(_pair(names[before], names[word]), shards)
                order = np.argsort(shard, kind="stable")
                found, data = [], []
                for k, a, b in _cuts(shard[order]):
                    held = order[a:b]
                    own, number = np.unique(np.concatenate([before[held], word[held], first[held]]), return_inverse=True)
                    found.append(k)
                    data.append(_packed(names[own], *number.astype(np.uint32).reshape(3, -1), times[held]))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(data, pa.binary())], ["shard", "data"])

    def merge_counts(table: pa.Table) -> pa.Table:
        parts = [_unpacked(x.as_py(), "u8", "u4", "u4", "u4", "u4") for x in table.column("data")]
        before, word, first = (np.concatenate([p[0][p[k]] for p in parts]) for k in (1, 2, 3))
        times = np.concatenate([p[4] for p in parts])
        pair = _pair(before, word)
        key = _pair(pair, first)
        order = np.argsort(key)
        at = _runs(key[order])
        (times,), order = _sums(order, at, times), order[at]
        key, pair, before, word, first = (x[order] for x in (key, pair, before, word, first))
        # A pair counts by the different words before it.
        order = np.argsort(pair)
        at = _runs(pair[order])
        joined, (seen,) = np.diff(np.append(at, len(pair))), _sums(order, at, times)
        file = _write(folder, *(x for k, n in ((key, times), (pair[order][at], joined)) for x in (k[n == 1], k[n > 1], n[n > 1])))
        out = [(-1, table.column("shard")[0].as_py(), file, _of_counts(times) + _of_counts(joined), b"")]

        def send(first_part: int, names: np.ndarray, *values: np.ndarray) -> None:
            for k, a, b in _cuts(_shard(names, shards)):
                out.append((first_part + k, 0, "", [], _packed(names[a:b], *(v[a:b] for v in values))))

        context = _pair(first, before)
        before, word = before[order][at], word[order][at]
        order = np.argsort(context)
        at = _runs(context[order])
        send(shards, context[order][at], *_sums(order, at, *_kinds(times)))
        # Both roles of a word: what follows it, and what it follows.
        names, number = np.unique(np.concatenate([before, word]), return_inverse=True)
        order = np.argsort(number, kind="stable")
        none = np.zeros(len(word), np.int64)
        roles = [np.concatenate([x, none]) for x in _kinds(joined)] + [np.concatenate([none, x]) for x in (seen, none + 1)]
        send(0, names, *_sums(order, _runs(number[order]), *roles))
        return pa.table(list(map(list, zip(*out, strict=True))), schema=part_schema)

    def merge_facts(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        if part < 0:
            return table.select(["part", "shard", "file", "counts"])
        parts = [_unpacked(x.as_py(), "u8", *["i8"] * (4 if part >= shards else 6)) for x in table.column("data")]
        names, *values = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(names, kind="stable")
        at = _runs(names[order])
        names, values = names[order][at], np.stack(_sums(order, at, *values), axis=1)
        counts = []
        if part >= shards:
            # Pairs with a single follower are known from the table of pairs, except for a text's begin.
            kept = (values[:, 0] > 1) | (names == NOTHING)
            names, values = names[kept], values[kept]
        else:
            seen, joined = values[:, 4], values[:, 5]
            counts = [int(seen.sum()), int((seen > 0).sum()), int(joined.sum()), *_of_counts(joined)]
        return pa.table([[part], [part % shards], [_write(folder, names, values)], [counts]], schema=file_schema)

    file_schema = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("file", pa.string()), ("counts", pa.list_(pa.int64()))])
    part_schema = file_schema.append(pa.field("data", pa.binary()))
    ddl = "part bigint, shard bigint, file string, counts array<bigint>"
    counted = rows.mapInArrow(count, "shard bigint, data binary")
    merged = counted.groupBy("shard").applyInArrow(merge_counts, f"{ddl}, data binary")
    found = merged.groupBy("part").applyInArrow(merge_facts, ddl).collect()
    counts, words, contexts = ([r for r in found if a <= r.part < b] for a, b in ((-1, 0), (0, shards), (shards, 2 * shards)))
    total = np.sum([r.counts for r in words], axis=0) if words else np.zeros(7, int)
    kinds = np.sum([r.counts for r in counts], axis=0) if counts else np.zeros(8, int)
    return Model(*({r.shard: r.file for r in x} for x in (counts, contexts, words)), int(total[0]), int(total[1]), int(total[2]),
                 _discounts(kinds[:4]), _discounts(kinds[4:]), _discounts(total[3:]),
                 (int(total[3]), int(total[4]), int(total[1] - total[3] - total[4])), shards)


class Reader:
    """Looks words, pairs and triples up in the mapped tables."""

    def __init__(self, model: Model):
        self.model, self.shards = model, model.shards
        self.counts = {k: _mapped(f, *["u8", "u8", "i8"] * 2) for k, f in model.counts.items()}
        self.contexts, self.words = ({k: _mapped(f, "u8", "i8") for k, f in x.items()} for x in (model.contexts, model.words))

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), max(0, len(table) - 1))
        return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)

    def facts(self, tables: dict[int, list[np.ndarray]], keys: np.ndarray, width: int) -> np.ndarray:
        """Per word or pair: tokens after it, and kinds of followers seen once, twice and more; per
        word also its count and the number of different words before it."""
        own, back = np.unique(keys, return_inverse=True)
        out = np.zeros((len(own), width), np.int64)
        for k, a, b in _cuts(_shard(own, self.shards)):
            if k in tables:
                names, values = tables[k]
                at, found = self._find(names, own[a:b])
                out[a:b][found] = values.reshape(-1, width)[at[found]]
        return out[back]

    def times(self, pair: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each pair follows the word before it, and how many different words it follows."""
        shard, out = _shard(pair, self.shards), np.zeros((2, len(pair)), np.int64)
        for row, key in enumerate((_pair(pair, first), pair)):
            order = np.lexsort((key, shard)) if row == 0 else np.argsort(key)
            for k, a, b in _cuts(shard[order]):
                if k not in self.counts:
                    continue
                asked = order[a:b]
                one, many, times = self.counts[k][3 * row : 3 * row + 3]
                _, once = self._find(one, key[asked])
                out[row, asked[once]] = 1
                at, more = self._find(many, key[asked])
                out[row, asked[more]] = times[at[more]]
        return out[0], out[1]

    def log_probability(self, word: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each word's probability after the two before it, and each word's count."""
        m = self.model
        tokens, previous = np.append(word, BEGIN), _previous(lengths)
        facts = self.facts(self.words, tokens, 6)
        seen, joined = facts[:-1, 4], facts[:-1, 5]
        unseen = 1 / (m.distinct + 1)
        if not m.tokens:
            return np.full(len(word), math.log10(unseen)), seen
        e = np.array(m.word_discounts)
        one, two, rest = m.joined_words
        left = (e[1] * one + e[2] * two + e[3] * rest) / m.joined
        alone = (joined - e[np.minimum(joined, 3)]) / m.joined + left * unseen
        at = previous[:-1]
        before, first = tokens[at], tokens[previous[at]]
        times, pairs = self.times(_pair(before, word), first)
        context = self.facts(self.contexts, _pair(first, before), 4)
        context[(context[:, 0] == 0) & (np.append(pairs, 0)[at] > 0)] = 1, 1, 0, 0
        after_one = _interpolated(pairs, facts[at, :4], m.pair_discounts, alone)
        return np.log10(_interpolated(times, context, m.discounts, after_one)), seen


def _interpolated(times: np.ndarray, context: np.ndarray, discounts: tuple[float, ...], lower: np.ndarray) -> np.ndarray:
    """Discounted shares of the context's tokens, and what the discounts leave by the lower order."""
    d, after = np.array(discounts), np.maximum(context[:, 0], 1)
    return np.where(context[:, 0] > 0, (times - d[np.minimum(times, 3)] + (context[:, 1:] @ d[1:]) * lower) / after, lower)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` is true, then score every text.

    Returns per row: id, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word frequencies), ``score`` (by
    the model) and ``perplexity``. NULL and empty texts consist of their end only. Repeated rows are
    counted and scored each; other columns are not read.
    """
    model = train(docs.where(training), text_col)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, m = Reader(sent.value), sent.value
        for places, held, word, lengths in _chunks(batches, 1, SCORED):
            log, seen = reader.log_probability(word, lengths)
            base = np.log10((seen + 1) / (m.tokens + m.distinct + 1))
            start = np.cumsum(lengths) - lengths
            sums = [np.add.reduceat(x, start) for x in ((seen > 0).astype(np.int64), base, log)]
            ids = pa.concat_arrays([held[k].column(0).slice(at, n) for k, at, n in _spans(places)])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(lengths), pa.array(sums[0]), pa.array(np.full(len(lengths), m.tokens)), pa.array(sums[1]), pa.array(sums[2]), pa.array(10 ** np.minimum(300, -sums[2] / lengths))],
                ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, perplexity double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _spans(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Places (batch, row) in order as (batch, first row, rows)."""
    at = 0
    while at < len(places):
        end = at
        while end < len(places) and places[end][0] == places[at][0]:
            end += 1
        yield *places[at], end - at
        at = end
