"""CSV files read in many small parts, with line breaks and quotes in cells."""

from __future__ import annotations

import csv
import random

import pytest

from catalink.sources.files import csv_scan_numbered


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("part", ["64", "1000", "134217728"])
def test_any_split_gives_the_same_records(spark, scratch, part, ending):
    """Made-up cells."""
    rng = random.Random(5)
    pieces = ["a", "é", " ", ",", '"', '""', "\n", "\n\n", "x,\n", "long words "]
    rows = [["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(3)] for _ in range(150)]
    for n in range(2):
        with open(f"{scratch}/{n}.csv", "w", encoding="utf-8-sig" if n == 0 else "utf-8", newline="") as f:
            csv.writer(f, lineterminator=ending).writerows([["First", 'Se"cond', "Third "], *rows[n * 90 : 90 + n * 60]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = csv_scan_numbered(spark, scratch, "n")
        assert df.columns == ["n", "First", 'Se"cond', "Third "]
        found = sorted(map(tuple, df.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == [(n, *(c or None for c in row)) for n, row in enumerate(rows)]
