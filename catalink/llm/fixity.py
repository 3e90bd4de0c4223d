"""Fixity audit of web archives: find the records in which two replicas differ.

Every record is hashed once per replica. Records are grouped by ranges of their offset in the
archive file, and ranges by ``FANOUT`` into larger ones, up to one root per archive; a node's hash
covers the hashes of its children in order. Equal roots prove equal archives. Below unequal roots
only the branches that differ are followed, so the comparison costs as much as there is damage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.session import ensure_checkpoint_dir

RANGE_BYTES = 1 << 18
FANOUT = 16


def _leaves(records: DataFrame) -> DataFrame:
    return records.select(
        F.coalesce("archive", F.lit("")).alias("archive"), F.coalesce("offset", F.lit(-1)).cast("bigint").alias("offset"),
        F.coalesce(F.length("record"), F.lit(-1)).cast("bigint").alias("length"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"),
    )


def _parents(nodes: DataFrame, size: int) -> DataFrame:
    """Nodes (archive, place, digest) of the ranges that hold ``size`` places each."""
    part = F.struct(F.col("place").alias("a"), F.col("length").alias("b"), F.col("digest").alias("c"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(part)), lambda x: F.concat_ws(":", x.a, x.b, x.c)), ",")
    return nodes.groupBy("archive", F.floor(F.col("place") / size).alias("place")).agg(F.sha2(text, 256).alias("digest")).withColumn("length", F.lit(0).cast("bigint"))


def _unequal(a: DataFrame, b: DataFrame) -> DataFrame:
    joined = a.select("archive", "place", F.col("digest").alias("a")).join(b.select("archive", "place", F.col("digest").alias("b")), ["archive", "place"], "full")
    return joined.where(~F.col("a").eqNullSafe(F.col("b"))).select("archive", "place")


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two copies of the same archives.

    Both tables have the columns ``archive`` (file name), ``offset`` (bytes before the record) and
    ``record`` (binary); others are not read. Returns archive, offset, ``status`` (``changed``,
    ``missing`` in the replica or ``extra`` there) and the expected and found digests. Equal tables
    and two empty tables give no rows. A NULL archive counts as the name "", a NULL offset as -1 and
    a NULL record as one that differs from an empty one. Rows repeated at one offset are compared
    by their number and content: a surplus row is reported as missing or extra.
    """
    ensure_checkpoint_dir(original.sparkSession)
    leaves = [_leaves(x).checkpoint() for x in (original, replica)]
    furthest = max((x.agg(F.max("offset")).first()[0] or 0) for x in leaves)
    levels = [[_parents(x.withColumnRenamed("offset", "place"), RANGE_BYTES).checkpoint() for x in leaves]]
    ranges = furthest // RANGE_BYTES + 1
    while ranges > 1:
        levels.append([_parents(x, FANOUT).checkpoint() for x in levels[-1]])
        ranges = -(-ranges // FANOUT)
    bad = _unequal(*levels[-1]).checkpoint()
    for level in reversed(levels[:-1]):
        inside = [x.withColumn("up", F.floor(F.col("place") / FANOUT)).join(bad.withColumnRenamed("place", "up"), ["archive", "up"], "left_semi") for x in level]
        bad = _unequal(*inside).checkpoint()
    counted = []
    for name, x in zip(("expected", "found"), leaves, strict=True):
        held = x.withColumn("place", F.floor(F.col("offset") / RANGE_BYTES)).join(bad, ["archive", "place"], "left_semi")
        counted.append(held.groupBy("archive", "offset", "length", "digest").agg(F.count(F.lit(1)).alias(name)))
    odd = counted[0].join(counted[1], ["archive", "offset", "length", "digest"], "full").na.fill(0, ["expected", "found"]).where("expected != found")
    lists = [F.sort_array(F.flatten(F.collect_list(F.when(F.col(a) > F.col(b), F.expr(f"array_repeat(digest, int({a} - {b}))"))))).alias(a) for a, b in (("expected", "found"), ("found", "expected"))]
    pairs = odd.groupBy("archive", "offset").agg(*lists).select("archive", "offset", F.explode(F.arrays_zip("expected", "found")).alias("x"))
    status = F.when(F.col("x.found").isNull(), "missing").when(F.col("x.expected").isNull(), "extra").otherwise("changed")
    return pairs.select("archive", "offset", status.alias("status"), F.col("x.expected").alias("expected_digest"), F.col("x.found").alias("found_digest"))
