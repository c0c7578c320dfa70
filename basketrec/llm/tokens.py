"""Encode a corpus as token ids, with no limit on vocabulary size.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and an EOS token ends each text.
Documents are packed into *chunks* of a few megabytes. Each chunk is dictionary-encoded, so only its
distinct words, rather than all tokens, are aggregated globally and joined with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
)

from basketrec.llm import varints
from basketrec.llm.arrays import RaggedArray, sizes_to_offsets
from basketrec.llm.frames import store
from basketrec.llm.texts import LOWER_WHITESPACE_TABLE, iter_batch_chunks, split_words
from basketrec.operators.groups import with_row_number
from basketrec.sources.scratch import IterationState

EOS_ID = 0
CHUNK_BYTES = 6 << 20

_CHUNKS_SCHEMA = """doc_ids array<long>, learn array<boolean>, sizes array<long>, slots binary,
    words array<struct<word: binary, n: long>>"""


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded training counts by token id.

    Run ``k`` starts at ``first_ids[k]`` and has count ``counts[k]``; the last count is 0. Ids are
    ordered by descending count, so N tokens need fewer than sqrt(2N) + 2 runs for any vocabulary.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def unknown(self) -> int:
        """The id shared by all out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @property
    def total(self) -> int:
        """The number of training tokens."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id."""
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Convert counts to probabilities, with add-0.5 smoothing over known and unknown ids."""
        vocab_size = self.unknown if self.total else 0
        return (counts + 0.5) / (self.total + 0.5 * (vocab_size + 1))


@dataclass(frozen=True)
class Vocabulary:
    """A ``(word, id)`` lookup table of training words, with 1-based ids, and their counts."""

    words: DataFrame
    unigrams: Unigrams


@dataclass(frozen=True)
class Corpus:
    """A materialized table of encoded chunks, read with :class:`Chunk`, and its vocabulary."""

    chunks: DataFrame
    vocabulary: Vocabulary


def encode_corpus(
    docs: DataFrame,
    learn: Column | None = None,
    vocabulary: Vocabulary | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> Corpus:
    """Encode the ``text`` column as token ids, treating nulls as empty strings.

    Rows where ``learn`` is true (all rows by default) are flagged as training data. If no
    ``vocabulary`` is given, one is built from the training rows.
    """
    is_train = lit(True) if learn is None else learn.eqNullSafe(True)
    texts = docs.select(col("doc_id").cast("long"), is_train.alias("learn"), "text")
    packed = texts.mapInArrow(
        lambda batches: map(_pack_chunk, iter_batch_chunks(batches, chunk_bytes)),
        _CHUNKS_SCHEMA,
    )
    state = IterationState()
    chunks = store(
        packed.withColumn("chunk", monotonically_increasing_id()), state.advance
    )
    vocabulary = vocabulary or _build_vocabulary(chunks)

    entries = chunks.select(
        "chunk", posexplode(col("words.word")).alias("slot", "word")
    )
    ids = store(
        entries.join(vocabulary.words.hint("shuffle_hash"), "word", "left")
        .select(
            "chunk",
            "slot",
            coalesce("id", lit(vocabulary.unigrams.unknown)).alias("id"),
        )
        .groupBy("chunk")
        .applyInArrow(_pack_ids, "chunk long, ids binary")
    )
    encoded = chunks.drop("words").join(ids, "chunk", "left")
    encoded = encoded.withColumn("ids", coalesce("ids", lit(b"")))
    return Corpus(store(encoded, state.advance), vocabulary)


class Chunk:
    """One corpus row, deserialized inside a task.

    ``slots`` is the token stream as chunk-local dictionary indices, with EOS before, between and
    after the texts. ``ids`` maps each slot to its token id. ``sizes`` holds each text's token
    count, including EOS.
    """

    def __init__(self, row: pa.RecordBatch) -> None:
        self.key = row["chunk"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.learn = row["learn"].flatten().to_numpy(zero_copy_only=False)
        self.sizes = row["sizes"].flatten().to_numpy()
        self.slots = varints.unpack(row["slots"]).values.astype(np.int32)
        self.ids = np.append(EOS_ID, varints.unpack(row["ids"]).values)

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        """Lazily deserialize each row of ``batches`` into a chunk."""
        return (
            cls(batch[row : row + 1]) for batch in batches for row in range(len(batch))
        )

    def windows(self, width: int, marked_only: bool = False) -> np.ndarray:
        """Return sliding windows of slots, one column per token.

        Each window starts at the preceding token and is padded with EOS past the end of its text.
        If ``marked_only`` is true, only training texts are included.
        """
        n_tokens = len(self.slots) - 1
        padded = np.append(self.slots, np.full(width, EOS_ID, np.int32))
        windows = np.stack(
            [padded[offset : offset + n_tokens] for offset in range(width)]
        )
        for offset in range(2, width):
            windows[offset, windows[offset - 1] == EOS_ID] = EOS_ID
        return (
            windows.compress(np.repeat(self.learn, self.sizes), 1)
            if marked_only
            else windows
        )


def _pack_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"], LOWER_WHITESPACE_TABLE)
    encoded = pc.dictionary_encode(words.strings())
    sizes = np.diff(words.offsets)
    dictionary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    is_train = np.repeat(docs["learn"].to_numpy(zero_copy_only=False), sizes)
    counts = np.bincount(indices[is_train], minlength=len(dictionary))

    def to_list_row(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "doc_ids": to_list_row(docs["doc_id"]),
            "learn": to_list_row(docs["learn"]),
            "sizes": to_list_row(sizes + 1),
            "slots": _pack_row(np.insert(indices + 1, words.offsets, EOS_ID)),
            "words": to_list_row(
                pa.StructArray.from_arrays([dictionary, counts], ["word", "n"])
            ),
        }
    )


def _pack_ids(entries: pa.Table) -> pa.Table:
    ids = np.empty(len(entries), np.int64)
    ids[entries["slot"].to_numpy()] = entries["id"].to_numpy()
    return pa.table({"chunk": entries["chunk"][:1], "ids": _pack_row(ids)})


def _pack_row(values: np.ndarray) -> pa.Array:
    return varints.pack(RaggedArray.from_matrix(values[None]))


def _build_vocabulary(chunks: DataFrame) -> Vocabulary:
    entries = chunks.select(inline("words")).where("n > 0")
    counts = store(entries.groupBy("word").agg(F.sum("n").alias("n")))
    words = with_row_number(counts, [], [desc("n"), "word"], "id").select("word", "id")
    n_texts = chunks.agg(F.sum(size(array_remove("learn", False)))).first()[0] or 0
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    first_ids = sizes_to_offsets(np.append(1, histogram["count"].to_numpy()))
    return Vocabulary(
        words, Unigrams(first_ids, np.hstack([n_texts, histogram["n"].to_numpy(), 0]))
    )
