"""Input signals for the quality model: heuristic votes and hashed word features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, expr, when

from basketrec.llm.arrays import RaggedArray, mix64
from basketrec.llm.texts import (
    WHITESPACE_TABLE,
    hash_shingles,
    split_words,
    make_text_udf,
)

GOOD, BAD = 1, -1
PHRASE_WORDS = 4

# Each labeller votes when its SQL condition on the measures is true, and abstains otherwise.
LABELLERS = {
    "shouting": (BAD, "shouted > 0.3"),
    "symbol_noise": (BAD, "symbolic > 0.2"),
    "few_plain_words": (BAD, "n_words > 0 AND plain < 0.6"),
    "one_word_dominates": (BAD, "n_words >= 8 AND top_word > 0.4"),
    "repeated_phrases": (BAD, "repeated > 0.4"),
    "tiny_vocabulary": (BAD, "n_words >= 20 AND n_distinct < 2 * sqrt(n_words)"),
    "no_sentences": (BAD, "n_words >= 60 AND sentence_ends < 0.01"),
    "plain_prose": (GOOD, "plain > 0.85 AND repeated < 0.25"),
    "sentences": (
        GOOD,
        "sentence_ends >= 0.03 AND symbolic + shouted < 0.1 AND repeated < 0.45",
    ),
    "function_words": (
        GOOD,
        "short BETWEEN 0.12 AND 0.7 AND top_word < 0.2 AND repeated < 0.35",
    ),
}

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(7)
_BYTES_BY_CLASS = {
    _SPACE: b" ",
    _LOWER: b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    _UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _STOP: b".?!",
    _PAUSE: b",;:'\"()-",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        _SYMBOL,
    )
    for byte in range(256)
)

# A word shape encodes the classes of the first two and last two bytes, plus a short-word flag.
_FIRST, _SECOND, _PENULTIMATE, _LAST, _IS_SHORT = np.indices((8, 8, 8, 8, 2)).reshape(
    5, -1
)
_IS_SHOUTED = (_FIRST == _UPPER) & (_SECOND == _UPPER)
_IS_SYMBOLIC = (
    (_FIRST == _SYMBOL)
    | (_LAST == _SYMBOL)
    | (_PENULTIMATE == _STOP) & (_LAST == _STOP)
)
_IS_PLAIN = np.isin(_FIRST, [_LOWER, _UPPER, _PAUSE]) & ~_IS_SHOUTED & ~_IS_SYMBOLIC
_RATIO_MASKS = {
    "shouted": _IS_SHOUTED,
    "symbolic": _IS_SYMBOLIC,
    "plain": _IS_PLAIN,
    "sentence_ends": _IS_PLAIN & (_LAST == _STOP),
    "short": (_FIRST == _LOWER) & (_LAST == _LOWER) & (_IS_SHORT == 1),
}


class TextProfile:
    """Word, word shape and phrase counts for each text in a batch."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, WHITESPACE_TABLE)
        byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
        shapes = np.zeros(len(words.starts), np.uint16)
        for positions in (
            words.starts,
            words.starts + 1,
            words.ends - 2,
            words.ends - 1,
        ):
            shapes = shapes << 3 | byte_classes[positions]
        hashes = words.hashes()
        self.n_words = hashes.sizes
        self.words = hashes.tally()
        self.shapes = RaggedArray(
            shapes << 1 | (words.ends - words.starts < 4), words.offsets
        ).tally()
        self.phrases = hash_shingles(hashes, PHRASE_WORDS).tally()

    def measures(self) -> dict[str, np.ndarray]:
        """Return ``n_words``, ``n_distinct`` and the word ratios used by the labellers."""
        words, word_counts = self.words
        shapes, shape_counts = self.shapes
        phrases, phrase_counts = self.phrases
        counts = {
            "top_word": RaggedArray(word_counts, words.offsets).reduce(np.maximum),
            "repeated": RaggedArray(phrase_counts - 1, phrases.offsets).reduce(),
        }
        for name, mask in _RATIO_MASKS.items():
            counts[name] = RaggedArray(
                shape_counts * mask[shapes.values], shapes.offsets
            ).reduce()
        ratios = {
            name: count / np.maximum(self.n_words, 1) for name, count in counts.items()
        }
        return {"n_words": self.n_words, "n_distinct": words.sizes, **ratios}

    def features(self, bucket_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in COO form (rows, buckets, values); duplicate entries add up.

        Each text has four distributions: words, word shapes, word repetition and phrase
        repetition. Feature values are the square roots of the relative frequencies.
        """
        families = (
            self.words,
            self.shapes,
            _repetition_histogram(*self.words),
            _repetition_histogram(*self.phrases),
        )
        parts = []
        for family_id, (keys, counts) in enumerate(families):
            rows = keys.owners()
            totals = RaggedArray(counts, keys.offsets).reduce()
            hashes = mix64(keys.values.astype(np.uint64) + np.uint64(family_id << 32))
            buckets = (hashes >> (64 - bucket_bits)).view(np.int64)
            parts.append((rows, buckets, np.sqrt(counts / totals[rows])))
        return tuple(np.concatenate(part) for part in zip(*parts))


MEASURES_SCHEMA = ", ".join(
    f"{name} double"
    for name in ("n_words", "n_distinct", "top_word", "repeated", *_RATIO_MASKS)
)


def make_profile_udf(
    func: Callable[[TextProfile], dict], schema: str
) -> Callable[..., Column]:
    """Create a UDF that profiles a text column and returns the output of ``func`` as a struct."""
    return make_text_udf(lambda texts: func(TextProfile(texts)), schema)


def votes(labellers: dict[str, tuple[int, str]]) -> Column:
    """Return an array of each labeller's vote, with 0 for abstain. Needs the measure columns."""
    return array(
        *(when(expr(rule), vote).otherwise(0) for vote, rule in labellers.values())
    )


def _repetition_histogram(
    keys: RaggedArray, counts: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return a per-text histogram of occurrences, binned by the log2 of their key's count."""
    histogram = np.bincount(
        keys.owners() * 64 + np.frexp(counts)[1], counts, len(keys) * 64
    )
    nonzero = np.flatnonzero(histogram)
    return (
        RaggedArray(
            nonzero % 64, np.searchsorted(nonzero, np.arange(len(keys) + 1) * 64)
        ),
        histogram[nonzero],
    )
