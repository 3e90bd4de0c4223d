"""JSON rendering of result rows for serving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """One JSON object per row with every column in order; NULLs are written as ``null``.

    Spark's ``to_json`` drops NULL fields by default, so ``ignoreNullFields`` is turned off.
    With ``key``, the result is ``key, json``; otherwise just ``json``.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("json")
    return df.select(F.col(key), doc) if key else df.select(doc)
