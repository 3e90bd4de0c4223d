"""Structured Streaming jobs over arriving export lines and crawl rows.

Each job reads its table folder as a file stream, keeps its progress in a checkpoint folder and
writes exactly once: appends go to a file sink (whose commit log makes restarts neither lose nor
double rows) and upserts go through ``foreachBatch`` into atomically committed batch folders named
by the micro-batch id, so a replayed batch is recognised and skipped. ``run`` drives a query to the
end of the available input (``availableNow``), which is also how a scheduled job would run it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from catalink import schemas
from catalink.functions.text import matching_form
from catalink.operators.catalog_store import CatalogTable
from catalink.operators.link import link_columns, ranked_ids_sql
from catalink.operators.rules import ProviderRules, annotate_lines
from catalink.sources.store import BatchStore

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
LATE_AFTER = "7 days"
LATE_AFTER_MICROS = 7 * DAY_MICROS


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or a file) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def lag_micros() -> F.Column:
    return F.unix_micros("ingested_at") - F.unix_micros("measured_at")


def is_late() -> F.Column:
    """Arrived more than seven days after a known measurement time."""
    return F.col("measured_at").isNotNull() & (lag_micros() > F.lit(LATE_AFTER_MICROS))


# ---------------------------------------------------------------- late lines


def late_lines(export: DataFrame) -> DataFrame:
    """Lines arriving more than seven days after measurement, with the lag in whole hours."""
    return export.where(is_late()).select(
        "line_no", "measured_at", "ingested_at", F.floor(lag_micros() / F.lit(HOUR_MICROS)).cast("long").alias("lag_hours")
    )


def start_late_lines(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append late lines of the arriving export to a quarantine table at ``sink``."""
    stream = read_stream(spark, source, schemas.MODEL_EXPORT, files_per_trigger)
    return (
        late_lines(stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- daily counts


def _utc_day(column: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / F.lit(DAY_MICROS)).cast("int"))


def daily_counts(export: DataFrame) -> DataFrame:
    """Per UTC day of measurement and normalised provider: lines that arrived in time, in parts.

    The watermark of seven days, which bounds the state, follows the earlier of measurement and
    arrival: a line dated in the future must not make later lines look late. A day's lines can so
    fall into several windows, of which each has a row (window_day, day, provider, n_lines).
    """
    on_time = export.where(F.col("measured_at").isNotNull() & (lag_micros() <= F.lit(LATE_AFTER_MICROS)))
    return (
        on_time.withColumn("known_at", F.least("measured_at", "ingested_at"))
        .withWatermark("known_at", LATE_AFTER)
        .groupBy(F.window("known_at", "1 day").alias("w"), _utc_day("measured_at").alias("day"), matching_form("provider").alias("provider"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(_utc_day("w.start").alias("window_day"), "day", "provider", "n_lines")
    )


DAILY_COUNTS = T.StructType(
    [
        T.StructField("window_day", T.DateType()),
        T.StructField("day", T.DateType()),
        T.StructField("provider", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_daily_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain daily counts at ``sink``: each micro-batch's updated counts are committed as one
    batch folder named by its id; the current count of a window is the one of the latest batch."""
    store = BatchStore(spark, sink, DAILY_COUNTS)

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.commit(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{batch_id:012d}")

    stream = read_stream(spark, source, schemas.MODEL_EXPORT, files_per_trigger)
    return (
        daily_counts(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The current daily counts: each window's value in the latest committed batch, summed by day."""
    updates = BatchStore(spark, sink, DAILY_COUNTS).read()
    latest = updates.groupBy("window_day", "day", "provider").agg(F.max_by("n_lines", "batch_id").alias("n_lines"))
    return latest.groupBy("day", "provider").agg(F.sum("n_lines").cast("long").alias("n_lines"))


# ---------------------------------------------------------------- link map


def link_arriving(export: DataFrame, candidates: DataFrame, rules: ProviderRules) -> DataFrame:
    """Link arriving lines against the recorded candidates, joined on ``line_no``."""
    lines = annotate_lines(export.select("line_no", "model", "provider"), rules)
    recorded = candidates.select("line_no", F.expr(ranked_ids_sql("candidates")).alias("ranked")).hint("merge")
    linked = link_columns(lines.join(recorded, "line_no", "left"), rules)
    return linked.select(
        F.col("line_no").alias("kaggle_row_id"),
        F.col("model").alias("model_name"),
        "provider",
        "hf_repo_id",
    )


def start_link_map(
    spark: SparkSession,
    source: str,
    candidates: DataFrame,
    rules: ProviderRules,
    sink: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the link of every arriving line to the link-map table at ``sink``.

    Each micro-batch reads only the candidates between its smallest and largest line number and is
    committed under its batch id, so a batch replayed after a restart is skipped.
    """
    store = BatchStore(spark, sink, schemas.LINK_MAP)

    def commit(batch: DataFrame, batch_id: int) -> None:
        lines = batch.agg(F.min("line_no").alias("first"), F.max("line_no").alias("last")).first()
        if lines["first"] is not None:
            near = candidates.where(F.col("line_no").between(lines["first"], lines["last"]))
            store.commit(link_arriving(batch, near, rules), f"{batch_id:012d}")

    stream = read_stream(spark, source, schemas.MODEL_EXPORT, files_per_trigger)
    return (
        stream.select("line_no", "model", "provider")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )


def read_link_map(spark: SparkSession, sink: str) -> DataFrame:
    return BatchStore(spark, sink, schemas.LINK_MAP).read()


# ---------------------------------------------------------------- catalog upserts


CATALOG_COLUMNS = ["id", "likes", "downloads", "downloadsAllTime", "status_code", "crawled_at"]


def catalog_schema() -> T.StructType:
    return T.StructType([f for f in schemas.HUB_REPOS.fields if f.name in CATALOG_COLUMNS])


def start_catalog_upsert(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Upsert arriving crawl rows into the stored catalog; newest crawl per id wins.

    Each micro-batch is committed to a ``CatalogTable`` under its batch id, so a batch replayed
    after a restart is skipped; every ``compact_every`` batches the table is compacted, which
    keeps reads bounded.
    """
    table = CatalogTable(spark, table_path, catalog_schema())

    def commit(batch: DataFrame, batch_id: int) -> None:
        if table.merge(batch.select(*CATALOG_COLUMNS), f"{batch_id:012d}") and (batch_id + 1) % compact_every == 0:
            table.compact()

    stream = read_stream(spark, source, schemas.HUB_REPOS, files_per_trigger)
    return (
        stream.select(*CATALOG_COLUMNS)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )


def read_catalog(spark: SparkSession, table_path: str) -> DataFrame:
    return CatalogTable(spark, table_path, catalog_schema()).read()
