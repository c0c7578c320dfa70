"""The in-task structures, each against its plain definition."""

from __future__ import annotations

import math
import os.path
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketrec.llm import elias_fano, set_sketch, varints
from basketrec.llm.arrays import RaggedArray, mix64, sizes_to_offsets
from basketrec.llm.ngram_trie import (
    PROBABILITY_CODEBOOK,
    Trie,
    node_starts,
    quantise,
    argsort_ngrams,
)
from basketrec.llm.prefix_hashes import PrefixHashes
from basketrec.llm.suffix_array import SuffixArray
from basketrec.llm.texts import (
    LOWER_WHITESPACE_TABLE,
    chunks,
    hash_shingles,
    split_words,
)
from tests.llm.corpus import tokens

no_deadline_settings = settings(deadline=None, max_examples=60)
texts = st.lists(st.none() | st.text("abAB \t\n\x00é😀", max_size=60), max_size=8)
symbol_lists = st.lists(st.integers(0, 2), max_size=120)


@no_deadline_settings
@given(texts)
def test_words_and_their_hashes_follow_the_texts(rows):
    split = split_words(pa.array(rows, pa.string()), LOWER_WHITESPACE_TABLE)
    expected = [word for text in rows for word in tokens(text)]
    assert [word.decode() for word in split.strings().to_pylist()] == expected
    assert np.diff(split.offsets).tolist() == [len(tokens(text)) for text in rows]
    hashes = split.hashes().values.tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@no_deadline_settings
@given(texts)
def test_shingles_are_tallied_within_each_text(rows):
    hashes = split_words(pa.array(rows, pa.string()), LOWER_WHITESPACE_TABLE).hashes()
    distinct, counts = hash_shingles(hashes, 3).tally()
    for row, text in enumerate(map(tokens, rows)):
        runs = Counter(
            tuple(text[at : at + 3]) for at in range(max(len(text) - 2, bool(text)))
        )
        assert sorted(RaggedArray(counts, distinct.offsets)[row]) == sorted(
            runs.values()
        )


def test_chunks_cover_all_rows_and_never_cut_a_text():
    parts = chunks(pa.array(["a" * 5000, None, "b", "c" * 900, "d"]), 1000)
    assert [(part.start, part.stop) for part in parts] == [(0, 1), (1, 4), (4, 5)]


@no_deadline_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)), max_size=5))
def test_packed_integers_come_back(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    unpacked = varints.unpack(
        varints.pack(RaggedArray(values, sizes_to_offsets([len(row) for row in rows])))
    )
    assert [unpacked[row].tolist() for row in range(len(rows))] == rows


@no_deadline_settings
@given(
    st.lists(
        st.integers(0, 2**60) | st.integers(0, 99), min_size=1, max_size=200
    ).map(sorted)
)
def test_elias_fano_gives_every_value_and_successor(values):
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(values)))
    assert coded[np.arange(len(values))].tolist() == values
    wanted = [
        0,
        2**62,
        *values,
        *(value + 1 for value in values),
        *(v // 2 for v in values),
    ]
    places, is_equal = coded.successor(np.array(wanted))
    assert places.tolist() == [bisect_left(values, value) for value in wanted]
    assert is_equal.tolist() == [value in values for value in wanted]


def test_elias_fano_is_as_small_as_promised():
    values = np.sort(np.random.default_rng(0).integers(0, 10**7, 10**5))
    assert 64 * len(elias_fano.encode(values)) / len(values) < 2.1 + math.log2(100)


def test_a_saved_trie_is_mapped_and_finds_exactly_its_ngrams(tmp_path):
    rng = np.random.default_rng(1)
    ids = np.array([0, 1, 2, 70, 5000, 2**22, 2**34])
    stored, asked = (ids[rng.integers(0, len(ids), (3, n))] for n in (60, 500))
    stored = stored[:, argsort_ngrams(stored)]
    assert stored.T.tolist() == sorted(stored.T.tolist())
    values = [rng.uniform(0.01, 1, len(level)) for level in node_starts(stored)]
    uri = (tmp_path / "a trie").as_uri()
    Trie.build(stored, values, values).save(uri)

    allocated = pa.total_allocated_bytes()
    trie = Trie.open(uri)
    assert pa.total_allocated_bytes() <= allocated
    codes = {
        tuple(stored[: depth + 1, column]): code
        for depth, level in enumerate(node_starts(stored))
        for column, code in zip(level, quantise(values[depth]))
    }
    expected = [
        [codes.get(tuple(ngram[:n]), 0) for n in (2, 2, 3)] for ngram in asked.T
    ]
    assert trie.lookup(asked).tolist() == expected


def test_quantising_loses_little():
    values = 10 ** -np.linspace(0, 12, 5000)
    assert (
        np.abs(np.log10(PROBABILITY_CODEBOOK[quantise(values)] / values)).max() < 0.05
    )


@no_deadline_settings
@given(symbol_lists, symbol_lists)
def test_prefix_hashes_find_common_extensions(left, right):
    hashes = PrefixHashes(np.array(left + right, np.int64))
    limit = np.array([min(len(left), len(right))])
    middle = np.array([len(left)])
    forward = hashes.common_extension(middle * 0, middle, limit)
    backward = hashes.common_extension(
        middle, middle + len(right), limit, backward=True
    )
    assert forward[0] == len(os.path.commonprefix([left, right]))
    assert backward[0] == len(os.path.commonprefix([left[::-1], right[::-1]]))


def test_prefix_hashes_tell_apart_the_strings_that_fool_word_arithmetic():
    morse = np.bitwise_count(np.arange(4096)).astype(np.int64) % 2
    hashes = PrefixHashes(morse).of(np.array([0, 2048]), np.array([2048, 2048]))
    assert hashes[0] != hashes[1]


@no_deadline_settings
@given(symbol_lists, symbol_lists)
def test_the_suffix_array_sorts_and_finds(text, phrase):
    corpus = [*text, 3, *text, *text, 4]
    index = SuffixArray(np.array([*corpus, *phrase, 5]), len(corpus))
    assert index.order.tolist() == sorted(
        range(len(corpus)), key=lambda at: corpus[at:]
    )
    lengths = np.arange(1, len(phrase) + 1)
    starts = np.full(len(phrase), len(corpus))
    found = index.search(starts, lengths, after=True) - index.search(starts, lengths)
    places = range(len(corpus))
    assert found.tolist() == [
        sum(corpus[i : i + n] == phrase[:n] for i in places) for n in lengths
    ]


def _build_sketches(*spans: tuple[int, int]) -> np.ndarray:
    sets = [mix64(np.arange(*span)) for span in spans]
    return set_sketch.build_sketches(
        RaggedArray(np.concatenate(sets), sizes_to_offsets([len(s) for s in sets]))
    )


def test_sketches_merge_and_do_not_depend_on_their_batch():
    left, empty, right, union, one = _build_sketches(
        (0, 700), (0, 0), (300, 90_000), (0, 90_000), (5, 6)
    )
    assert (set_sketch.merge_sketches(left, right) == union).all()
    assert not empty.any()
    assert (one == _build_sketches((5, 6))[0]).all() and one.all()


@pytest.mark.parametrize(
    "shift, size", [(0, 1000), (80, 1000), (0, 850), (500, 1500), (1000, 900)]
)
def test_the_joint_estimate_is_near_the_similarity(shift, size):
    shared = min(1000 - shift, size)
    similarity = shared / (1000 + size - shared)
    estimates = []
    passes = []
    for start in range(0, 300_000, 5000):
        own, other = _build_sketches(
            (start, start + 1000), (start + shift, start + shift + size)
        )
        joint = set_sketch.JointEstimate(own, 1000, other[None], np.array([size]))
        estimates.append(joint.likeliest()[0])
        passes.append(joint.may_reach(0.85, 1e-6)[0])
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)
    assert set(passes) == {similarity >= 0.85}
