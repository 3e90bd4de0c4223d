"""Packing of tokenized documents into training sequences by shortest-pack-first.

Only the histogram of piece lengths decides the layout: lengths are placed from the longest to the
shortest, always into the emptiest packs, and packs of equal content are kept as one pattern with a
count. The patterns are then joined back to the pieces by their rank among pieces of equal length.
The plan has at most two patterns per length, however many documents there are.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.session import ensure_checkpoint_dir

#: Words whose ids each worker remembers, from one task to the next. A word takes about 150 bytes.
CACHED_WORDS = 250_000
#: Bytes of text whose new words are encoded together.
GROUP_BYTES = 1 << 21
#: Marks at the end of a word that are encoded on their own.
MARKS = b".,;:!?"
#: Rows that are ranked together.
RANKED_ROWS = 50_000


@lru_cache(maxsize=1)
def _encoder(tokenizer: str):
    """The tokenizer and the ids of the words that it has met in this worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer), {}


def _learn(words: set[bytes], encoder, known: dict[bytes, bytes]) -> dict[bytes, bytes]:
    """The ids of new words, four bytes each. Those met first, the frequent ones, are also remembered.

    A new word is looked up without the marks behind it and in lower case before it is encoded.
    """
    split = {}
    for w in words:
        stem = w.rstrip(MARKS)
        split[w] = (stem.lower(), w[len(stem) :]) if stem[-1:].isalnum() else (w, b"")
    new = [*{part for parts in split.values() for part in parts if part and part not in known}]
    found = encoder.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
    fresh = {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(new, found, strict=True)} | {b"": b""}
    ids_of = lambda part: fresh[part] if part in fresh else known[part]
    fresh |= {w: ids_of(stem) + ids_of(marks) for w, (stem, marks) in split.items()}
    known.update(islice(fresh.items(), max(0, CACHED_WORDS - len(known))))
    return fresh


def _texts_ids(texts: pa.Array, encoder, known: dict[bytes, bytes]) -> Iterator[bytes]:
    """The ids of each text. New words of many texts are encoded in one call."""
    group, size = [], 0
    for k, value in enumerate(texts):
        text = value.as_py() or b""
        group.append(text.split())
        size += len(text)
        if size >= GROUP_BYTES or k == len(texts) - 1:
            fresh = _learn({w for words in group for w in words if w not in known}, encoder, known)
            for words in group:
                yield b"".join([known[w] if w in known else fresh[w] for w in words])
            group, size = [], 0


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of ``size`` ids, the last one shorter.

    ``tokenizer`` is the content of a tokenizer file that reads text in lower case and never joins
    text across white space, nor letters or digits with marks; so the ids of words are reused.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _encoder(tokenizer)
        end = np.uint32(end_id).tobytes()
        for b in batches:
            row, start, length, crc, total, kept = [], [], [], [], [], []
            for k, found in enumerate(_texts_ids(b.column(1), encoder, known)):
                ids = found + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    row.append(k)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids) // 4)
                    if keep_ids:
                        kept.append(np.frombuffer(piece, "<i4"))
            columns = [b.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
    return rows.mapInArrow(run, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids array<int>" * keep_ids)


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths that fit into ``size``, with the number of packs of each."""
    packs: list[tuple[int, int, tuple[int, ...], int]] = []
    made = 0
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        while left:
            if packs and packs[0][0] + length <= size:
                filled, _, pattern, count = heapq.heappop(packs)
            else:
                # no pack has room: fill new ones with as many pieces of this length as they hold
                each = min(size // length, left)
                made += 1
                grown.append((each * length, made, (length,) * each, left // each))
                left %= each
                if left:
                    made += 1
                    grown.append((left * length, made, (length,) * left, 1))
                break
            used = min(left, count)
            made += 1
            grown.append((filled + length, made, (*pattern, length), used))
            if used < count:
                made += 1
                heapq.heappush(packs, (filled, made, pattern, count - used))
            left -= used
            if not packs or packs[0][0] + length > size:
                for pack in grown:
                    heapq.heappush(packs, pack)
                grown = []
        for pack in grown:
            heapq.heappush(packs, pack)
    return [(pattern, count) for _, _, pattern, count in sorted(packs)]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length the rows (first rank, first sequence, offset) of its places, by rank."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            at = ranks.get(length, 0)
            found.setdefault(length, []).append((at, sequence, offset))
            ranks[length] = at + count
            offset += length
        sequence += count
    return {k: np.array(v, np.int64) for k, v in found.items()}


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (id, start, length, ...) of at most ``size``.

    Pieces of equal length are ranked in slices of bounded size, so a length that most documents
    share does not meet in one task.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_packs(histogram, size)))
    slices = sum(histogram.values()) // RANKED_ROWS + 1
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("id", "start"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = sliced.groupBy("length", "slice").count().select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "slice").orderBy("id", "start", "ids_crc32")
    ranked = sliced.withColumn("nth", F.row_number().over(within)).join(first, ["length", "slice"])
    ranked = ranked.select(*pieces.columns, (F.col("first") + F.col("nth") - 1).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, rank = (b.column(x).to_numpy(zero_copy_only=False) for x in ("length", "sequence_id"))
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for one in np.unique(length):
                at, table = length == one, places.value[int(one)]
                row = table[np.searchsorted(table[:, 0], rank[at], "right") - 1]
                sequence[at], offset[at] = row[:, 1] + rank[at] - row[:, 0], row[:, 2]
            yield pa.RecordBatch.from_arrays([*b.columns[:-2], pa.array(sequence), pa.array(offset)], b.schema.names)

    return ranked.mapInArrow(place, ranked.schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``size`` ids with little padding.

    Returns one row per piece: the id, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, with ``keep_ids`` the ``ids`` themselves, and the piece's place:
    ``sequence_id`` and ``offset``. Every document ends in ``end_id``, so NULL, empty and wordless
    texts are one piece of one id. Repeated rows are packed once each. Other columns are not read.
    """
    pieces = tokenized_pieces(docs, tokenizer, size, end_id, id_col, text_col, keep_ids)
    return pack_pieces(pieces, size).withColumnRenamed("id", id_col)
