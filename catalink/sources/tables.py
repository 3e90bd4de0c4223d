"""Typed reads of the input tables from a folder of Parquet files (``<root>/<name>.parquet``)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from catalink import schemas
from catalink.operators.rules import ProviderRules


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, so types never depend on inference."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class Tables:
    """The inputs of the integration job, read lazily from one folder; ``given`` tables replace
    those of the same name."""

    def __init__(self, spark: SparkSession, root: str, **given: DataFrame):
        self.spark = spark
        self.root = root
        self.given = given

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return read_table(self.spark, self.root, name)

    @property
    def model_export(self) -> DataFrame:
        return self.table("model_export")

    @property
    def repo_candidates(self) -> DataFrame:
        return self.table("repo_candidates")

    @property
    def hub_repos(self) -> DataFrame:
        return self.table("hub_repos")

    @property
    def metrics_cache(self) -> DataFrame:
        return self.table("metrics_cache")

    @cached_property
    def rules(self) -> ProviderRules:
        return ProviderRules.from_table(self.table("provider_rules"))
