"""A fitted linear model, stored as plain weights so that scoring is a single column expression."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.sources.storage import SharedPath


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus a weight for each named feature column."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        examples: DataFrame,
        feature_cols: Sequence[str],
    ) -> LinearModel:
        """Train a Spark ML estimator on the ``feature_cols`` of the examples."""
        vector = array_to_vector(
            F.array(*(F.col(name).cast("double") for name in feature_cols))
        )
        model = estimator.fit(examples.withColumn(estimator.getFeaturesCol(), vector))
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(SharedPath(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a JSON file."""
        SharedPath(spark, path).write_text(json.dumps(asdict(self), indent=2))

    def value(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))
