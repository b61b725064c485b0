"""Classify rows from hashed token features using MLlib's logistic regression."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    expr,
    lit,
    map_from_arrays,
)

from storelens.folders import new_version, iter_committed_versions
from storelens.operators.frames import materialize, create_local_df

# Tokens are hashed to this many weights per label, so the model's size does not grow with the data.
NUM_HASH_FEATURES = 2**15
MAX_LABELS = 1000

_SCORE_BINS = 10_000


class TokenFeatureClassifier(NamedTuple):
    """Predicts label probabilities from ``cues``, an array of strings. ``model`` is None with fewer than two labels."""

    labels: list[str]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, train_df: DataFrame, label_col: str) -> TokenFeatureClassifier:
        """Train on labelled rows, collapsing duplicate examples into a single weighted row."""
        weighted_df = materialize(
            train_df.groupBy(
                "cues", col(label_col).cast("string").alias("name")
            ).count()
        )
        label_counts = dict(
            weighted_df.groupBy("name").sum("count").limit(MAX_LABELS + 1).collect()
        )
        if len(label_counts) > MAX_LABELS:
            raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
        labels = sorted(label_counts)
        if len(labels) < 2:
            return cls(labels, None)
        indexed_df = weighted_df.withColumn(
            "label", array_position(lit(labels), col("name")) - 1
        )
        # Manual labels are noisy; regularization keeps the model from overfitting to their errors.
        reg_param = 0.2 / sum(label_counts.values()) ** 0.5
        lr = LogisticRegression(
            weightCol="count",
            regParam=reg_param,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        return cls(labels, lr.fit(_hash_features(indexed_df)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TokenFeatureClassifier:
        """Load the latest committed version of the classifier."""
        latest = next(iter_committed_versions(spark, model_dir), None)
        if not latest:
            raise LookupError(f"No model has been saved in {model_dir}")
        path = latest.path
        labels = (
            spark.read.schema("labels array<string>")
            .parquet(f"{path}/labels")
            .first()
            .labels
        )
        return cls(
            labels,
            (
                LogisticRegressionModel.load(f"{path}/weights")
                if len(labels) > 1
                else None
            ),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier as a new version, keeping earlier versions for rollback."""
        next_version = next(
            (
                version.number + 1
                for version in iter_committed_versions(spark, model_dir)
            ),
            0,
        )
        with new_version(spark, model_dir, next_version) as path:
            create_local_df(
                spark, [(self.labels,)], "labels array<string>"
            ).write.parquet(f"{path}/labels")
            if self.model:
                self.model.save(f"{path}/weights")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, a map from each label to its probability."""
        scored_df = df
        probabilities = array_repeat(lit(1.0), len(self.labels))
        if self.model:
            scored_df = self.model.transform(_hash_features(df))
            probabilities = vector_to_array("probability")
        labels = lit(self.labels).cast("array<string>")
        return scored_df.select(
            *df.columns, map_from_arrays(labels, probabilities).alias("chances")
        )


def area_under_roc(
    scored_df: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Compute the ROC AUC for boolean labels and scores in [0, 1], with scores rounded to four decimals."""
    return (
        scored_df.groupBy(expr(f"rint({score_col} * {_SCORE_BINS}) AS step"))
        .agg(
            expr(f"double(count_if({label_col})) AS good"),
            expr(f"double(count_if(NOT {label_col})) AS bad"),
        )
        .selectExpr("*", "sum(bad) OVER (ORDER BY step) - bad / 2 AS beaten")
        .selectExpr("try_divide(sum(good * beaten), sum(good) * sum(bad))")
        .first()[0]
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="cues",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(df)
