"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates each heuristic's
accuracy from their agreement, and the accuracies convert a document's votes into a posterior label.
These labels train a linear classifier on hashed features, which can also score texts on which all
heuristics abstain. The default heuristics assume space-delimited words; custom ones can be passed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    exp,
    inline,
    lit,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketrec.llm.arrays import RaggedArray
from basketrec.llm.frames import store
from basketrec.llm.quality_signals import (
    LABELLERS,
    MEASURES_SCHEMA,
    TextProfile,
    make_profile_udf,
    votes,
)
from basketrec.llm.texts import iter_batch_chunks

# The prior on each labeller's accuracy is equivalent to 8 correct votes out of 10.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
_EXAMPLES_PER_TASK = 2_500
_EXAMPLES_SCHEMA = StructType().add("features", VectorUDT()).add("posterior", "double")


@dataclass(frozen=True)
class LabelModel:
    """Labellers keyed by name, as in ``LABELLERS``, and their estimated accuracies."""

    labellers: dict[str, tuple[int, str]]
    accuracies: np.ndarray

    def posterior(self) -> Column:
        """Return the probability that a text is good given its votes. Needs the measure columns."""
        weights = lit(np.log(self.accuracies / (1 - self.accuracies)))
        weighted_votes = zip_with(
            votes(self.labellers), weights, lambda vote, weight: vote * weight
        )
        return 1 / (
            1 + exp(-aggregate(weighted_votes, lit(0.0), lambda acc, x: acc + x))
        )


@dataclass(frozen=True)
class QualityModel:
    """A label model and the classifier trained on its labels: bucket weights and an intercept."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, profile: TextProfile) -> np.ndarray:
        """Return the probability that each text is good, or 0 if it has no words."""
        rows, buckets, values = profile.features(len(self.weights).bit_length() - 1)
        margins = np.bincount(
            rows, self.weights[buckets] * values, len(profile.n_words)
        )
        return _sigmoid(margins + self.intercept) * (profile.n_words > 0)


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeller's accuracy by EM over the distinct vote patterns and their counts.

    Assumes labellers make independent errors and abstain equally often on good and bad texts. The
    class prior is uniform, because a learned prior would explain away one-sided labellers.
    """
    accuracies = np.full(patterns.shape[1], _PRIOR_ACCURACY)
    n_votes = counts @ np.abs(patterns) + _PRIOR_VOTES
    while True:
        p_good = _sigmoid(patterns @ np.log(accuracies / (1 - accuracies)))
        n_correct = (counts * p_good) @ (patterns > 0) + (counts * (1 - p_good)) @ (
            patterns < 0
        )
        accuracies, previous = (
            n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY
        ) / n_votes, accuracies
        if np.abs(accuracies - previous).max() < 1e-9:
            return accuracies


def fit_label_model(
    docs: DataFrame, labellers: dict[str, tuple[int, str]] = LABELLERS
) -> LabelModel:
    """Estimate accuracies from all documents' votes, grouped into at most 2^labellers patterns."""
    if not 1 <= len(labellers) <= 20:
        raise ValueError("there must be 1 to 20 labellers")
    measures = docs.select(
        inline(array(make_profile_udf(TextProfile.measures, MEASURES_SCHEMA)("text")))
    )
    pattern_counts = sorted(measures.groupBy(votes(labellers)).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(labellers)
    )
    return LabelModel(
        labellers,
        estimate_accuracies(patterns, np.array([n for _, n in pattern_counts])),
    )


def train_quality_model(
    docs: DataFrame,
    labellers: dict[str, tuple[int, str]] = LABELLERS,
    max_examples: int = 20_000,
    bucket_bits: int = 16,
    reg_param: float = 1e-4,
) -> QualityModel:
    """Fit the label model on all of ``docs`` and the classifier on at most ``max_examples`` texts.

    Training examples are distinct texts sampled by hash. Each is used as both a positive and a
    negative example, weighted by its posterior. If no text has words, the classifier predicts 0.5.
    """
    label_model = fit_label_model(docs, labellers)
    texts = docs.select("text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw"))
    candidates = texts.where(
        col("text").rlike(r"\S") & (col("draw") * docs.count() < max_examples)
    )
    sample = store(candidates.distinct())
    selected_draws = sample.select("draw").orderBy("draw").limit(max_examples)
    n_examples, max_draw = selected_draws.agg(count("*"), F.max("draw")).first()
    if not n_examples:
        return QualityModel(label_model, np.zeros(1 << bucket_bits), 0.0)

    measures = inline(
        array(make_profile_udf(TextProfile.measures, MEASURES_SCHEMA)("text"))
    )
    with_measures = sample.where(col("draw") <= max_draw).select("text", measures)
    examples = (
        with_measures.select("text", label_model.posterior().alias("posterior"))
        .repartition(n_examples // _EXAMPLES_PER_TASK + 1)
        .mapInArrow(partial(_vectorize_examples, bucket_bits), _EXAMPLES_SCHEMA)
        .selectExpr(
            "features", "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"
        )
    )
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=30,
        family="binomial",
    ).fit(examples)
    return QualityModel(
        label_model, classifier.coefficients.toArray(), classifier.intercept
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``votes``, their ``weak_label``, the classifier's ``score`` and ``keep`` to every row.

    ``keep`` is true when the score is at least ``threshold``. Null texts and texts without words
    score 0. Existing columns with these names are replaced. Duplicate rows are preserved, and empty
    input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_profile_udf(
        lambda profile: {
            **profile.measures(),
            "score": broadcast_model.value.score(profile),
        },
        f"{MEASURES_SCHEMA}, score double",
    )
    row = (
        col("row")
        .withField("votes", votes(model.labels.labellers))
        .withField("weak_label", model.labels.posterior())
        .withField("score", col("score"))
        .withField("keep", col("score") >= threshold)
    )
    scored = docs.select(struct("*").alias("row"), inline(array(score_udf("text"))))
    return scored.select(row.alias("row")).select("row.*")


def _vectorize_examples(
    bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert texts to Spark ML sparse feature vectors."""
    schema = to_arrow_schema(_EXAMPLES_SCHEMA)
    for chunk in iter_batch_chunks(batches):
        rows, buckets, values = TextProfile(chunk["text"]).features(bucket_bits)
        cells, cell_indices = np.unique(
            rows << bucket_bits | buckets, return_inverse=True
        )
        offsets = np.searchsorted(cells >> bucket_bits, np.arange(len(chunk) + 1))
        vector_fields = [
            np.zeros(len(chunk), np.int8),
            np.full(len(chunk), 1 << bucket_bits, np.int32),
            RaggedArray(
                (cells % (1 << bucket_bits)).astype(np.int32), offsets
            ).to_lists(),
            RaggedArray(np.bincount(cell_indices, values), offsets).to_lists(),
        ]
        vectors = pa.StructArray.from_arrays(
            vector_fields, schema.field("features").type.names
        )
        yield pa.record_batch([vectors, chunk["posterior"]], schema.names).cast(schema)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
