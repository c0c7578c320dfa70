"""Logistic regression ensemble that combines model scores into a purchase probability."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    exp,
    lit,
    map_from_arrays,
    when,
)

from basketrec.functions.scores import Model, as_column
from basketrec.operators.baskets import Baskets
from basketrec.operators.counts import PairStats, count_items
from basketrec.operators.groups import build_label_grid
from basketrec.sources.scratch import materialize

_REGULARIZATION = 1e-4
_MAX_ITERATIONS = 25
# Scores span many orders of magnitude, so values above this threshold are log-scaled.
_SCORE_RESOLUTION = 0.01


@dataclass(frozen=True)
class Blend:
    """A fitted blend: the ``intercept`` and one weight per model name."""

    intercept: float
    weights: dict[str, float]

    def chance(self) -> Column:
        """Return the predicted purchase probability, given one score column per model."""
        terms = (weight * _scale_feature(name) for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the blend to a single-row DataFrame that :meth:`from_table` can read."""
        names = lit(list(self.weights))
        weights = lit(list(self.weights.values()))
        intercept_df = build_label_grid(spark, intercept=[self.intercept])
        return intercept_df.withColumn("weights", map_from_arrays(names, weights))

    @classmethod
    def from_table(cls, df: DataFrame) -> Blend:
        """Load a blend serialized by :meth:`as_table`."""
        return cls(**df.first().asDict())


def with_model_scores(
    pairs: DataFrame, stats: PairStats, models: Sequence[Model]
) -> DataFrame:
    """Return each ``(item_id, rec_id)``, co-purchased or not, with one ranking score per model."""
    score_cols = [
        when(col("co_count") == 0, as_column(model.ranking.apart))
        .otherwise(as_column(model.ranking.together))
        .alias(model.name)
        for model in models
    ]
    return stats.with_counts(pairs).select("item_id", "rec_id", *score_cols)


def fit_blend(
    candidates: DataFrame, model_names: Sequence[str], baskets: Baskets
) -> Blend:
    """Fit the probability that a multi-item basket containing the seed also has the candidate.

    Examples are aggregated per pair first, so training uses two weighted rows per candidate
    regardless of the number of orders. If either positive or negative examples are missing, the
    blend falls back to the first model.
    """
    baskets = baskets.where("basket_size > 1").stored()
    members = baskets.items(*baskets.key)
    hit_counts = (
        members.join(candidates, "item_id")
        .join(
            members.withColumnRenamed("item_id", "rec_id"),
            [*baskets.key, "rec_id"],
            "left_semi",
        )
        .groupBy("item_id", "rec_id")
        .agg(count("*").alias("n_hits"))
    )
    training_df = materialize(
        candidates.join(count_items(baskets), "item_id")
        .join(hit_counts, ["item_id", "rec_id"], "left")
        .fillna(0, ["n_hits"])
        .selectExpr(
            *model_names, "stack(2, 1D, n_hits, 0D, freq - n_hits) AS (label, n_cases)"
        )
        .where("n_cases > 0")
    )
    if training_df.select("label").distinct().count() < 2:
        return Blend(0.0, {name: float(name == model_names[0]) for name in model_names})

    features = array_to_vector(array(*map(_scale_feature, model_names)))
    estimator = LogisticRegression(
        weightCol="n_cases", regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(training_df.withColumn("features", features))
    return Blend(
        model.intercept, dict(zip(model_names, model.coefficients.toArray().tolist()))
    )


def _scale_feature(score: str) -> Column:
    return asinh(col(score) / _SCORE_RESOLUTION)
