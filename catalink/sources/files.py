"""CSV and keyed-JSON sources and sinks.

CSV: Spark's writer trims strings and quotes empty ones by default, and its reader needs
``escape='"'`` for doubled quotes, so both sides set their options explicitly. NULL is written as
an empty cell and an empty string as ``""``, which keeps the two apart on the way back. A leading
byte-order mark is written by prefixing U+FEFF to the first header and is stripped on read.

Keyed JSON: a document maps each key to its record (``{"<key>": {...}, ...}``). The sink groups
rows into shards of bounded size by a hash of the key and writes one document per file, since a file
is read as one document; the scan parses each document as a map and explodes it into rows.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.sources.store import path_exists

BOM = "\ufeff"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}
# an empty string is written as a quoted empty cell; on read that cell first becomes a sentinel
# (Spark would otherwise turn it into NULL like an unquoted empty cell) and then "" again
_WRITE_OPTIONS = {"emptyValue": '""', "quoteAll": "false"}
_EMPTY_SENTINEL = "\u0000"
# Rows of a keyed JSON document.
_SHARD_ROWS = 10_000


def csv_sink(df: DataFrame, path: str, bom: bool = False) -> None:
    """Overwrite ``path`` with a headed CSV (NULL as an empty cell); optionally with a BOM."""
    out = df
    if bom and df.columns:
        out = df.withColumnRenamed(df.columns[0], BOM + df.columns[0])
    writer = out.write.mode("overwrite")
    for k, v in {**_CSV_OPTIONS, **_WRITE_OPTIONS}.items():
        writer = writer.option(k, v)
    writer.csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = True, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV, with or without a BOM.

    With ``schema`` the columns are typed, else inferred, or text with ``infer=False``. Files whose
    cells hold no line breaks can be read with ``multi_line=False``, which splits large ones.
    """
    reader = spark.read.option("emptyValue", _EMPTY_SENTINEL)
    for k, v in _CSV_OPTIONS.items():
        reader = reader.option(k, v)
    reader = reader.option("multiLine", str(multi_line).lower())
    if schema is None:
        df = reader.option("inferSchema", str(infer).lower()).csv(path)
        first = df.columns[0] if df.columns else None
        df = df.withColumnRenamed(first, first.lstrip(BOM)) if first and first.startswith(BOM) else df
    else:
        # a declared schema names the columns positionally; the header line is skipped
        df = reader.schema(schema).option("enforceSchema", "true").csv(path)
    restored = {
        f.name: F.when(F.col(f.name) == _EMPTY_SENTINEL, F.lit("")).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(restored) if restored else df


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``number, record`` of all records of CSV files, headers left out, numbered from 0 in the order of
    the files and the records in them. The header of the first file has the number -1.

    Files are read as lines in blocks. A line begins a record if an even number of quotes comes before
    it; each block counts its quotes and records for both cases, and adding these up over the blocks
    tells which case holds.
    """
    meta = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    lines = spark.read.option("lineSep", "\n").text(path).select("value", *meta, F.monotonically_increasing_id().alias("place"))
    block = Window.partitionBy("file", "block").orderBy("place")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = lines.withColumn("quotes", quotes).withColumn("odd", (F.sum("quotes").over(block) - F.col("quotes")) % 2 == 1)
    filled = ~F.col("value").isin("", "\r")

    counted = lines.groupBy("file", "block").agg(
        (F.sum("quotes") % 2).alias("parity"), F.count_if(filled & ~F.col("odd")).alias("even_starts"), F.count_if(filled & F.col("odd")).alias("odd_starts")
    )
    # one row per block from here on
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("inside", F.coalesce(F.sum("parity").over(earlier), F.lit(0)) % 2 == 1)
    counted = counted.withColumn("starts", F.when(F.col("inside"), F.col("odd_starts")).otherwise(F.col("even_starts")))
    order = Window.orderBy("file", "block")
    blocks = counted.select(
        "file", "block", "inside", (F.sum("starts").over(order) - F.col("starts")).alias("before"), F.dense_rank().over(Window.orderBy("file")).alias("headers"),
        (F.row_number().over(Window.partitionBy("file").orderBy("block")) == 1).alias("first_block"),
    )
    placed = lines.join(blocks, ["file", "block"]).withColumn("begins", filled & (F.col("odd") == F.col("inside")))
    placed = placed.withColumn("nth", F.count_if("begins").over(block)).where(F.col("begins") | (F.col("odd") != F.col("inside")))
    header = F.col("first_block") & (F.col("nth") == 1) & (F.col("headers") > 1)
    numbered = placed.where(~header).select((F.col("before") + F.col("nth") - 1 - F.col("headers")).alias("number"), F.struct("block", "place", "value").alias("line"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("line")), lambda x: x["value"]), "\n")
    return numbered.groupBy("number").agg(F.regexp_replace(joined, r"\r\z", "").alias("record"))


def csv_scan_numbered(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read headed CSV as text columns, with each record's position from 0 as column ``name``.

    Large files are read by many tasks, also where cells hold line breaks. Quotes must be balanced, as
    every CSV writer leaves them. Empty cells are NULL; a byte-order mark is ignored; all files have the
    header of the first."""
    records = _csv_records(spark, path)
    header = records.where(F.col("number") == -1).first()
    names = next(csv.reader(io.StringIO(header["record"].lstrip(BOM), newline=""))) if header else []
    schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(names))])
    options = {k: v for k, v in _CSV_OPTIONS.items() if k not in ("header", "encoding")} | {"emptyValue": "", "maxCharsPerColumn": "-1"}
    rows = records.where(F.col("number") >= 0).select("number", F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "), options).alias("r"))
    return rows.select(F.col("number").alias(name), *[F.col(f"r.c{k}").alias(n) for k, n in enumerate(names)])


def keyed_json_sink(df: DataFrame, key: str, path: str, shards: int | None = None) -> None:
    """Write ``{key: record}`` documents, one per file, keeping NULLs and non-ASCII text.

    By default there are as many documents as keep each at about 10,000 rows.
    """
    shards = shards or df.count() // _SHARD_ROWS + 1
    record = F.struct(*[F.col(c) for c in df.columns])
    docs = (
        df.select(F.pmod(F.xxhash64(key), F.lit(shards)).alias("_shard"), F.col(key).alias("_k"), record.alias("_v"))
        .groupBy("_shard")
        .agg(F.map_from_entries(F.collect_list(F.struct("_k", "_v"))).alias("_doc"))
        .select(F.to_json("_doc", {"ignoreNullFields": "false"}).alias("value"))
    )
    docs.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def keyed_json_scan(spark: SparkSession, path: str, value_schema: T.StructType, key: str) -> DataFrame:
    """Rows of every ``{key: record}`` document under ``path``; a missing path is an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], value_schema)
    docs = spark.read.text(path, wholetext=True)
    parsed = docs.select(F.from_json("value", T.MapType(T.StringType(), value_schema)).alias("m"))
    rows = parsed.select(F.explode("m").alias("_k", "_v"))
    return rows.select(
        *[F.col("_k").alias(key) if f.name == key else F.col(f"_v.{f.name}").alias(f.name) for f in value_schema.fields]
    )
