"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training aggregates n-gram counts per task and then across the cluster, so only a language-by-bucket
matrix is collected to the driver. The matrix is size-checked and broadcast for inference, which
requires no shuffle.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, struct

from basketrec.llm.arrays import GOLDEN_GAMMA, RaggedArray
from basketrec.llm.frames import with_struct_fields
from basketrec.llm.texts import code_points, iter_batch_chunks, make_text_udf

UNDETERMINED = "und"
NOISE_ODDS = 0.01
MAX_MATRIX_CELLS = 1 << 24
# Each character expands to several 64-bit values, so keep chunks small enough for the CPU cache.
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding the log prior and n-gram bucket log-probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bucket_bits: int

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the most likely language and its posterior probability for each text.

        The posterior includes a noise class that is uniform over buckets. Text that resembles no
        known language is still labelled with the closest one, but gets a low score.
        """
        buckets, offsets = ngram_buckets(texts, self.max_order, self.bucket_bits)
        has_letters = np.diff(offsets) > 0
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = self.log_priors[:, None] + [
                RaggedArray(log_probs.take(buckets).sum(axis=0), offsets).reduce()
                for log_probs in self.log_probabilities
            ]
            log_joint = log_joint[:, has_letters]
            predictions[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            n_ngrams = self.max_order * np.diff(offsets)[has_letters]
            log_noise = np.log(NOISE_ODDS) - n_ngrams * self.bucket_bits * np.log(2)
            scores[has_letters] = np.exp(
                -np.logaddexp.reduce([*log_joint, log_noise] - log_joint.max(axis=0))
            )
        return {"lang_pred": predictions, "score": scores}


def ngram_buckets(
    texts: pa.Array, max_order: int, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash character n-grams and return a matrix of bucket indices and per-text column offsets.

    Row ``n - 1`` holds the n-grams ending at each letter and immediately after each word. Letters
    are lowercased, and all other characters are treated as spaces.
    """
    points = code_points(texts, margin=" " * max_order)
    letters = _lowercase_letter_table().take(points.values)
    end_positions = np.flatnonzero(letters[1:] | letters[:-1]) + 1
    buckets = np.empty((max_order, len(end_positions)), np.uint64)
    hashes = np.ones(len(end_positions), np.uint64)
    for lag in range(max_order):
        hashes += letters.take(end_positions - lag)
        hashes *= GOLDEN_GAMMA
        np.right_shift(hashes, 64 - bucket_bits, out=buckets[lag])
    return buckets.view(np.int64), np.searchsorted(end_positions, points.offsets)


def train_language_model(
    docs: DataFrame, max_order: int = 3, bucket_bits: int = 16, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Duplicate rows are each counted. If no rows qualify, the model has no languages. Raises
    ``ValueError`` if languages times buckets exceeds ``MAX_MATRIX_CELLS``; reduce ``bucket_bits``
    in that case.
    """
    if not (max_order >= 1 and 1 <= bucket_bits <= 24 and smoothing > 0):
        raise ValueError(
            "max_order and smoothing must be positive, and bucket_bits in 1 to 24"
        )
    labelled = docs.where(isnotnull("lang")).select(col("lang").cast("string"), "text")
    max_languages = MAX_MATRIX_CELLS >> bucket_bits
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bucket_bits} bucket_bits"
        )

    count_ngrams = partial(_count_ngrams, max_order=max_order, bucket_bits=bucket_bits)
    bucket_counts = (
        labelled.mapInArrow(count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(bucket_counts["lang"]).sort()
    counts = np.zeros((len(languages), (1 << bucket_bits) + 1))
    language_indices = pc.index_in(bucket_counts["lang"], languages).to_numpy()
    counts[language_indices, bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "n"
    ].to_numpy()
    ngram_counts = counts[:, :-1]
    n_texts = counts[:, -1]

    smoothed = ngram_counts + smoothing
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    # Penalise n-grams unseen in any language equally; otherwise smoothing would favour the
    # language with the least training data.
    log_probabilities[:, ~ngram_counts.any(axis=0)] = log_probabilities.min(initial=0)
    log_priors = np.log(n_texts / max(n_texts.sum(), 1))
    language_names = tuple(languages.to_pylist())
    return LanguageModel(
        language_names, log_priors, log_probabilities, max_order, bucket_bits
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score`` to each row, using only the full ``text``.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    has no languages. Ties resolve to the language that sorts first. Existing columns with these
    names are overwritten. Duplicate rows are preserved, and empty input returns an empty result.
    """
    return with_struct_fields(docs, _prediction_column(docs.sparkSession, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose prediction scores at least ``min_score`` and is in ``languages``, if given.

    ``lang`` is set to the predicted language; other columns are unchanged. A model with no
    languages cannot classify text, so every row containing a letter is kept with ``lang`` as is.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = inline(array(_prediction_column(docs.sparkSession, model)))
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return (
        docs.select(struct("*").alias("row"), prediction)
        .where(
            col("lang_pred").isin(sorted(allowed_languages))
            & (col("score") >= min_score)
        )
        .select(col("row").withField("lang", col("lang_pred")).alias("row"))
        .select("row.*")
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        _CHUNK_BYTES,
    )
    return predict_udf("text")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_order: int, bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra final bucket counts texts."""
    counts_by_language = defaultdict(lambda: np.zeros((1 << bucket_bits) + 1, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            counts = counts_by_language[language.as_py()]
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in iter_batch_chunks([language_batch], _CHUNK_BYTES):
                buckets, offsets = ngram_buckets(chunk["text"], max_order, bucket_bits)
                counts += np.bincount(buckets.reshape(-1), minlength=len(counts))
                counts[-1] += np.count_nonzero(np.diff(offsets))
    for language, counts in counts_by_language.items():
        used_buckets = np.flatnonzero(counts)
        labels = pa.repeat(language, len(used_buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": used_buckets, "n": counts[used_buckets]}
        )


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(points.view("U1"))
    for uppercase_point in np.flatnonzero(np.strings.istitle(points.view("U1"))):
        points[uppercase_point] = ord(chr(uppercase_point).lower()[0])
    return points * is_letter
