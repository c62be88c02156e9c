"""Word-level caching for subword tokenization.

A byte-level BPE never merges across a word boundary. Texts are therefore split into words, only
cache misses are tokenized, and each text's token ids are assembled from the per-word results.
"""

import base64
import os
import string
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from sirenlake.llm.arrays import lengths_to_offsets, pack, run_offsets, unpack
from sirenlake.llm.texts import PUNCTUATION, WHITE_SPACE, Texts, WordSpans, bytes_isin

SLICE_BYTES = 5 << 20

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_MEMO_BYTES = 12 << 20
_MEMO_SLOT_BITS = 22
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 64

# Returns the token ids of all input strings in order, grouped into sequences of any length.
Tokenise = Callable[[list[str]], Iterable[Sequence[int]]]


def tokenizer_file_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def split_pattern() -> regex.Pattern:
    """Compile ``SPLIT_PATTERN`` so that it splits text the same way as tiktoken.

    regex and tiktoken may support different Unicode versions. A character that only the newer one
    classifies as a letter or digit would otherwise produce ids the vocabulary does not expect.
    """
    pattern = SPLIT_PATTERN
    for category in r"\p{L}", r"\p{N}":
        if mismatched := _mismatched_unicode_ranges(category):
            # Exclude ASCII first so that most characters skip the range search.
            pattern = pattern.replace(
                category, rf"[{category}~~[[^\0-\x7f]&&[{mismatched}]]]"
            )
    return regex.compile(pattern, regex.VERSION1)


def _mismatched_unicode_ranges(category: str) -> str:
    """Return the character ranges where regex and tiktoken disagree about ``category``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", errors="ignore")
    ranks = {bytes([byte]): byte for byte in range(256)}
    # A tiktoken encoding drops any text that its pattern does not match.
    encoding = tiktoken.Encoding(
        category, pat_str=category, mergeable_ranks=ranks, special_tokens={}
    )
    matched = set(bytes(encoding.encode_ordinary(characters)).decode())
    mismatched = sorted(
        matched.symmetric_difference(regex.findall(category, characters))
    )
    runs = run_offsets(np.array([ord(char) - i for i, char in enumerate(mismatched)]))
    return "".join(
        f"{mismatched[start]}-{mismatched[stop - 1]}" for start, stop in pairwise(runs)
    )


def split_at_word_boundaries(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments that can be pre-tokenized independently with ``SPLIT_PATTERN``.

    A match never extends from a non-whitespace character into whitespace, or from an ASCII letter
    or digit into punctuation. Returns the segments and their per-text offsets.
    """
    content = np.frombuffer(texts.content, np.uint8)
    is_space = bytes_isin(texts.content, WHITE_SPACE)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (content > 0x7F)) + 1
    endings = (
        content[after_multibyte - 2].astype(np.int32) << 8
        | content[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(endings, _WIDE_SPACE_ENDINGS)]] = False
    is_punctuation = bytes_isin(texts.content, PUNCTUATION)
    is_boundary[1:-1] |= (
        is_punctuation[1:] & bytes_isin(texts.content, _ALPHANUMERIC)[:-1]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(content, boundaries), np.searchsorted(boundaries, texts.offsets)


class WordTokenCache:
    """A size-bounded cache of the token ids that a byte-level tokenizer produces for each word.

    ``token_lengths`` holds the byte length of each token, indexed by id. ``prefix`` is prepended
    to every word before tokenization.
    """

    def __init__(self, token_lengths: Sequence[int], prefix: bytes = b""):
        self._token_bytes = np.array(token_lengths, np.int32)
        self._prefix = prefix
        self._words = self._ids = pa.array([], pa.binary())

    def encode(
        self, words: pa.Array, offsets: np.ndarray, tokenize: Tokenise
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ragged rows of valid UTF-8 words into uint32 token ids and row offsets."""
        encoded = words.dictionary_encode()
        matches = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        all_words = pa.concat_arrays([self._words, new_words])
        new_ids = pack(
            *_tokenize_words(new_words, self._prefix, tokenize, self._token_bytes)
        )
        all_ids = pa.concat_arrays([self._ids, new_ids])

        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        num_cached = (
            int(np.searchsorted(unpack(all_words)[1], _MEMO_BYTES, "right")) - 1
        )
        self._words, self._ids = all_words[:num_cached], all_ids[:num_cached]
        ids, word_offsets = unpack(
            all_ids.take(cache_idx).take(encoded.indices), np.uint32
        )
        return ids, word_offsets[offsets]


class HashedWordTokenCache:
    """A variant of :class:`WordTokenCache` keyed by word hash.

    The cache is direct-mapped and never evicts, so lookups take constant time. Words that cannot
    be cached are tokenized once in each call that contains them.
    """

    def __init__(
        self, token_lengths: Sequence[int], dtype: np.dtype, prefix: bytes = b""
    ):
        self._token_bytes = np.array(token_lengths, np.int32)
        self._dtype = dtype
        self._prefix = prefix
        # Entry 0 is a sentinel that marks an empty slot.
        self._entries = np.zeros(1 << _MEMO_SLOT_BITS, np.int32)
        self._hashes = np.zeros(1, np.uint64)
        self._ids = pa.array([b""])

    def encode(
        self, words: WordSpans, hashes: np.ndarray, tokenize: Tokenise
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 words into token ids and per-text offsets."""
        entries = self._entries.take(_cache_slots(hashes))
        misses = np.flatnonzero((self._hashes.take(entries) != hashes) | (entries == 0))
        encoded = pa.array(hashes.take(misses)).dictionary_encode()
        new_hashes = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        # Dictionary codes are assigned in order, so their running maximum rises at each new word.
        first_idx = misses.take(run_offsets(np.maximum.accumulate(codes))[:-1])
        ids, offsets = _tokenize_words(
            words.as_column(first_idx), self._prefix, tokenize, self._token_bytes
        )
        all_ids = pa.concat_arrays([self._ids, pack(ids.astype(self._dtype), offsets)])
        entries[misses] = len(self._ids) + codes
        self._remember(new_hashes, all_ids[len(self._ids) :])
        ids, word_offsets = unpack(all_ids.take(entries), self._dtype)
        return ids, word_offsets[words.offsets]

    def _remember(self, hashes: np.ndarray, ids: pa.Array) -> None:
        free_bytes = _MEMO_BYTES - self._ids.nbytes
        candidates = np.flatnonzero(self._entries.take(_cache_slots(hashes)) == 0)
        admitted = candidates[
            np.diff(unpack(ids)[1]).take(candidates).cumsum() <= free_bytes
        ]
        if len(admitted):
            self._entries[_cache_slots(hashes[admitted])] = len(self._ids) + np.arange(
                len(admitted)
            )
            self._hashes = np.append(self._hashes, hashes[admitted])
            self._ids = pa.concat_arrays([self._ids, ids.take(admitted)])


def _cache_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _MEMO_SLOT_BITS)).view(np.int64)


def _tokenize_words(
    words: pa.Array, prefix: bytes, tokenize: Tokenise, token_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize words, concatenated where safe, and recover per-word offsets from token lengths."""
    content, offsets = unpack(pc.binary_join_element_wise(prefix, words, b""))
    joined = Texts(content.tobytes(), offsets[[0, -1]])
    can_concat = np.isin(
        offsets, unpack(split_at_word_boundaries(joined)[0])[1], kind="table"
    )
    can_concat[::_WORDS_PER_STRING] = can_concat[-1] = False
    bounds = pairwise(offsets[~can_concat].tolist())
    strings = (joined.content[start:end].decode() for start, end in bounds)
    id_lists = chain.from_iterable(map(tokenize, _batched(strings, _STRINGS_PER_CALL)))
    ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
    return ids, np.searchsorted(lengths_to_offsets(token_lengths.take(ids)), offsets)


def _batched(strings: Iterator[str], size: int) -> Iterator[list[str]]:
    while batch := list(islice(strings, size)):
        yield batch
