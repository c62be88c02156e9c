"""The vectorised text helpers match plain Python reference implementations."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from sirenlake.llm import counting, stream_vbyte
from sirenlake.llm.arrays import HashLookup, lengths_to_offsets
from sirenlake.llm.subwords import SPLIT_PATTERN, split_at_word_boundaries
from sirenlake.llm.texts import Texts, count_hashes_per_row, text_slices
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

TEXT_FRAGMENTS = [*"aA1 \n\t'.s\0\x1c\x85\xa0 　éà🚨", "'ll", "abcdefgh", "z" * 41]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
TEXTS = st.lists(st.none() | TEXT, max_size=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def make_texts(texts):
    return Texts.of(pa.array(texts, pa.string()))


def split_by_offsets(values, offsets):
    return [list(values[start:end]) for start, end in pairwise(offsets)]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_splitting_and_hashing(texts):
    words = make_texts(texts).words()
    decoded = [word.decode() for word in words.as_column().to_pylist()]
    assert split_by_offsets(decoded, words.offsets) == list(map(words_of, texts))
    hashes = words.hashes().tolist()
    assert len(set(zip(decoded, hashes))) == len(set(decoded)) == len(set(hashes))


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_shingles_never_span_texts(texts, width):
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        ]
        for words in filter(None, map(words_of, texts))
    ]
    hashes, offsets = make_texts(texts).words().shingles(width)
    pairs = set(zip(sum(expected, []), hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes))
    distinct_counts = np.diff(count_hashes_per_row(hashes, offsets)[2])
    assert distinct_counts[distinct_counts > 0].tolist() == [
        len(set(shingles)) for shingles in expected
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_splitting_at_word_boundaries_preserves_pre_tokens(texts):
    segments, offsets = split_at_word_boundaries(make_texts(texts))
    pre_tokens = [
        regex.findall(SPLIT_PATTERN, segment.decode())
        for segment in segments.to_pylist()
    ]
    actual = [sum(row, []) for row in split_by_offsets(pre_tokens, offsets)]
    assert actual == [regex.findall(SPLIT_PATTERN, text or "") for text in texts]


def test_slices_keep_every_text_intact():
    slices = list(
        text_slices(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:], most_bytes=50)
    )
    assert len(slices) > 3
    actual = [
        bytes(row).decode()
        for _, chunk in slices
        for row in split_by_offsets(chunk.content, chunk.offsets)
    ]
    assert actual == [text or "" for text in EDGE_CASE_TEXTS]


@HYPOTHESIS_SETTINGS
@given(*[st.sets(st.integers(0, 20) | st.integers(2**64 - 3, 2**64 - 1))] * 2)
def test_hash_lookup_returns_key_indices(stored_keys, query_keys):
    stored_keys, query_keys = sorted(stored_keys), list(query_keys)
    indices = HashLookup(np.array(stored_keys, np.uint64)).find(
        np.array(query_keys, np.uint64)
    )
    assert indices.tolist() == [
        stored_keys.index(key) if key in stored_keys else -1 for key in query_keys
    ]


def test_hash_counts_are_correct_when_buffer_overflows(monkeypatch):
    monkeypatch.setattr(counting, "_HELD_HASHES", 50)
    batches = np.random.default_rng(1).integers(0, 30, (20, 17))
    total = Counter()
    for hashes, counts in counting.merge_hash_counts(
        (batch, np.ones_like(batch)) for batch in batches
    ):
        total.update(dict(zip(hashes, counts)))
    assert total == Counter(batches.ravel())


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.sampled_from([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1])))
)
def test_stream_vbyte_round_trip(rows):
    values = np.array(sum(rows, []), np.uint32)
    counts = np.array(list(map(len, rows)), np.int64)
    encoded = stream_vbyte.encode(values, lengths_to_offsets(counts))
    decoded = stream_vbyte.decode(encoded.control, encoded.data.tobytes(), counts)
    assert decoded.tolist() == values.tolist()


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.sampled_from([0, 1, 255, 256, 257, 65535]))))
def test_narrow_dtypes_encode_the_same_as_uint32(rows):
    values = np.array(sum(rows, []), np.uint32)
    offsets = lengths_to_offsets(list(map(len, rows)))
    narrow = stream_vbyte.encode(
        values.astype(np.min_scalar_type(values.max(initial=0))), offsets
    )
    assert all(map(np.array_equal, narrow, stream_vbyte.encode(values, offsets)))


def test_control_bytes_are_stored_separately_from_data():
    encoded = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 7, 8]), np.array([0, 5])
    )
    assert encoded.control.tolist() == [0b00_10_01_00, 0]
    assert encoded.data.tolist() == [1, 2, 3, 4, 5, 6, 7, 8, 0, 0, 0]
