"""Jobs of (spark, root) over a folder of corpus tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm import decontaminate, html, metric_tree, ngrams, packing, privacy, quality, reputation, simhash, toxicity
from catalink.llm.reputation import Rule
from catalink.sources.tables import read_table

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
SEQUENCE_LENGTH = 4096


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, max_bits=4)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A toxicity model from the labels outside the held-out fifth."""
    return toxicity.learn(docs, labels.where(~toxicity.held_out("doc_id", 5, 0)))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of toxicity, and whether its label was held out from training."""
    docs = read_table(spark, root, "documents")
    model = toxicity_model(docs, read_table(spark, root, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", toxicity.held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted", "passages")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text statistics and whether its quality suffices for training."""
    return quality.filter_quality(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    return privacy.personal_data_digest(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model learned from six sevenths of them."""
    return ngrams.score_texts(read_table(spark, root, "documents"), ~toxicity.held_out("doc_id", 7, 2)).withColumn("held_out", toxicity.held_out("doc_id", 7, 2))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_main_text(read_table(spark, root, "pages"))


def read_tokenizer(folder: str | None = None) -> str:
    """The content of the word tokenizer's file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), read_tokenizer(tokenizers), SEQUENCE_LENGTH)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL may be crawled, by rule or by the reputation of its host."""
    return reputation.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    return decontaminate.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors most similar to each fiftieth embedding, by inner product of components in
    steps of 1/256. Embeddings with missing or infinite components take no part."""
    known = read_table(spark, root, "embeddings").where("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    steps = known.withColumn("embedding", F.expr("transform(embedding, x -> floor(256 * CAST(x AS DOUBLE)))"))
    return metric_tree.nearest_vectors(steps, F.col("vec_id") % 50 == 0, 5)
