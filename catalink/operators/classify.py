"""Predicting the open-source flag of an observation from its other measures (Spark ML).

Lines with a known flag are split deterministically by a hash of the row id into training and
held-out parts; missing measures are filled with training medians (one aggregation of approximate
medians; a measure with no values at all becomes a constant), and a pipeline standardises them and
fits a logistic regression. Every cleaned line is then scored, and the held-out accuracy tells
whether the measures carry signal about the flag.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.presets import MEASURE_NAMES

FEATURES = [m for m in MEASURE_NAMES if m != "open_source"]


def holdout_flag(key: str, percent: int = 20) -> F.Column:
    """Deterministic held-out membership from a hash of the key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent


@dataclass
class OpenSourceModel:
    model: PipelineModel
    features: list[str]
    medians: dict[str, float]

    @classmethod
    def fit(cls, models: DataFrame, key: str = "kaggle_row_id", label: str = "open_source", features: list[str] = FEATURES) -> "OpenSourceModel":
        train = models.where(F.col(label).isin(0, 1)).where(~holdout_flag(key))
        row = train.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, 10_000).alias(c) for c in features]).first()
        medians = {c: (row[c] if row[c] is not None else 0.0) for c in features}
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol="_raw"),
                StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
                LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.01),
            ]
        )
        data = _features(train, features, medians).withColumn("_label", F.col(label).cast("double"))
        return cls(pipeline.fit(data), features, medians)

    def score(self, models: DataFrame, key: str = "kaggle_row_id", label: str = "open_source") -> DataFrame:
        scored = self.model.transform(_features(models, self.features, self.medians))
        return scored.select(
            F.col(key),
            F.col(label),
            vector_to_array("probability")[1].alias("p_open_source"),
            F.col("prediction").cast("long").alias("predicted"),
            holdout_flag(key).alias("held_out"),
        )


def _features(models: DataFrame, features: list[str], medians: dict[str, float]) -> DataFrame:
    return models.withColumns(
        {f"_f_{c}": F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c]))) for c in features}
    )


def holdout_accuracy(scored: DataFrame, label: str = "open_source") -> DataFrame:
    """Accuracy on held-out lines with a known flag, next to the majority-class baseline."""
    held = scored.where(F.col("held_out") & F.col(label).isin(0, 1))
    return held.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("accuracy"),
        F.greatest(F.avg(F.col(label).cast("double")), 1 - F.avg(F.col(label).cast("double"))).alias("baseline"),
    )
