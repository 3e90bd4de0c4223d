"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are matched through the binary Golay code, which fills the space of 23-bit words with
spheres of radius 3 around 4,096 codewords. A 23-bit segment is decoded to all codewords within
distance 4, which are one or six; two segments that differ in at most two bits always share one,
since the word between them lies within 3 of a codeword. With at most four differing bits in 64,
one of five blocks of 12 or 13 bits is untouched, and of two segments cut from the other bits one
has at most two errors. So fingerprints meet on (untouched block, codeword) keys of about 25 bits.

Groups of near copies can be large, so members of a key are not paired with each other. Each is
compared with one centre, the components of these links are found, and only members that lie in
another component than their centre are compared with the other members of their key. Every pair
within the distance is compared or already connected, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.components import connected_components
from catalink.llm.words import blocks
from catalink.session import ensure_checkpoint_dir

#: Generator polynomial of the [23,12] Golay code.
GENERATOR = 0b101011100011
SEGMENT = 23


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Texts shorter than a shingle count as one shingle; texts without words give zero.
    """
    counts, total, words = np.zeros(64, np.int64), 0, []
    parts = [*blocks(text or b"")]
    for k, part in enumerate(parts):
        words = words + part.lower().split()
        last = k == len(parts) - 1
        if not words or len(words) < shingle and not last:
            continue
        joined, start, ends = b" ".join(words), [0], []
        for w in words:
            ends.append(start[-1] + len(w))
            start.append(ends[-1] + 1)
        digest = xxhash.xxh64_intdigest
        if total == 0 and len(words) < shingle:
            hashes = [digest(joined, 42)]
        else:
            hashes = [digest(joined[s:e], 42) for s, e in zip(start, ends[shingle - 1 :], strict=False)]
        total += len(hashes)
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        for at in range(0, len(bits), 255):
            counts += bits[at : at + 255].sum(0, dtype=np.uint8)
        words = words[len(words) - shingle + 1 :] if shingle > 1 else []
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big") if total else 0


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """One row (id, fp) per document, fp as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [fingerprint(x.as_py(), shingle) for x in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, fp bigint")


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndromes of single bits, and per syndrome the error patterns of up to four bits.

    A syndrome has one pattern of at most three bits; where that has exactly three, there are five
    more with four bits. Unused places hold -1.
    """
    syndromes = np.zeros(SEGMENT, np.int64)
    for k in range(SEGMENT):
        x = 1 << k
        for top in range(k, 10, -1):
            if x >> top & 1:
                x ^= GENERATOR << (top - 11)
        syndromes[k] = x
    patterns, used = np.full((2048, 6), -1, np.int64), np.zeros(2048, int)
    for weight in range(5):
        for bits in combinations(range(SEGMENT), weight):
            s = int(np.bitwise_xor.reduce(syndromes[list(bits)])) if bits else 0
            patterns[s, used[s]] = sum(1 << k for k in bits)
            used[s] += 1
    return syndromes, patterns


def codewords(segments: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords within distance 4 of each 23-bit segment, or -1."""
    syndromes, patterns = golay_tables()
    s = np.zeros_like(segments)
    for k in range(SEGMENT):
        s ^= np.where(segments >> k & 1, syndromes[k], 0)
    errors = patterns[s]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def match_keys(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """Keys of each fingerprint (rows), of which any two within ``max_bits`` share one; -1: none."""
    edges = np.linspace(0, 64, max(max_bits, 1) + 2).round().astype(int)
    x, out = fps.astype(np.uint64), []
    for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        turned = x if not low else (x >> np.uint64(low)) | (x << np.uint64(64 - low))
        width = int(high - low)
        clean = (turned & np.uint64((1 << width) - 1)).astype(np.int64)
        rest = turned >> np.uint64(width)
        for half in range(2):
            part = (rest >> np.uint64(SEGMENT * half) & np.uint64((1 << SEGMENT) - 1)).astype(np.int64)
            found = codewords(part)
            out.append(np.where(found < 0, -1, (2 * k + half << 44 | clean << 12)[:, None] | found))
    return np.concatenate(out, axis=1)


def _keyed(fps: DataFrame, max_bits: int) -> DataFrame:
    """Rows (key, fp) of distinct fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = b.column(0).to_numpy(zero_copy_only=False)
            keys = match_keys(fp.view(np.uint64), max_bits)
            row, _ = held = np.nonzero(keys >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(keys[held]), pa.array(fp[row])], ["key", "fp"])

    return fps.select("fp").mapInArrow(run, "key bigint, fp bigint")


def fingerprint_components(fps: DataFrame, max_bits: int) -> DataFrame:
    """Rows (fp, component) of the distinct fingerprints that link to another one."""
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits
    keyed = _keyed(fps, max_bits)
    centres = keyed.groupBy("key").agg(F.min("fp").alias("centre"), F.max("fp").alias("last"))
    centres = centres.where("centre < last").select("key", "centre").checkpoint()
    members = keyed.join(centres, "key").checkpoint()
    links = members.where((F.col("fp") != F.col("centre")) & near("fp", "centre")).select("fp", "centre")
    found = connected_components(links, "fp", "centre").checkpoint()

    label = found.select(F.col("node").alias("fp"), F.col("component").alias("own"))
    centre_label = found.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    placed = members.join(label, "fp", "left").join(centre_label, "centre", "left")
    placed = placed.select("key", "fp", F.coalesce("own", "fp").alias("own"), F.coalesce("main", "centre").alias("main")).checkpoint()
    apart = placed.where("own != main").select("key", F.col("fp").alias("other"), F.col("own").alias("other_own"))
    bridges = placed.join(apart, "key").where((F.col("own") != F.col("other_own")) & near("fp", "other"))
    bridges = bridges.select("own", "other_own").distinct().checkpoint()
    if bridges.isEmpty():
        return found.select(F.col("node").alias("fp"), "component")
    merged = connected_components(bridges, "own", "other_own").select(F.col("node").alias("own"), F.col("component").alias("merged"))
    alone = bridges.select(F.explode(F.array("own", "other_own")).alias("fp")).distinct()
    alone = alone.join(label, "fp", "left_anti").select("fp", F.col("fp").alias("own"))
    return label.unionByName(alone).join(merged, "own", "left").select("fp", F.coalesce("merged", "own").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of its group, itself included. NULL and wordless texts have
    the fingerprint zero and are linked like any other. Repeated rows stay repeated; rows with a
    NULL id join a group but never name it. Other columns are not read. ``max_bits`` is 0 to 5.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must lie between 0 and 5")
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    fps = rows.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    linked = fps.join(fingerprint_components(fps, max_bits), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    linked = linked.checkpoint()
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "component").select("fp", "component_id").checkpoint()
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all columns.

    Rows that repeat an id and its text count as one. Rows without an id can't be named, so they
    all stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    kept = docs.join(first, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
