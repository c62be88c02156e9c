"""Byte-level BPE encoding and decoding backed by sentencepiece.

A rank file is serialised directly into a sentencepiece model, with no training. Each byte maps to
one character, and each token becomes a piece made of those characters, scored by its negative rank.
Sentencepiece merges the highest-scoring pair first, choosing the leftmost on ties, which is
equivalent to rank-based BPE. Normalisation is the identity, so decoding is the inverse mapping.
"""

import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from sirenlake.functions.names import quoted
from sirenlake.llm import subwords
from sirenlake.llm.arrays import (
    as_lists,
    flatten_list_column,
    pack,
    iter_row_slices,
    unpack,
)
from sirenlake.llm.tasks import configure_python_workers
from sirenlake.llm.texts import Texts, text_slices

# Byte b maps to U+0100 + b. None of these characters is whitespace or special to sentencepiece.
_FIRST_LETTER = 0x100
_TO_LETTERS = {byte: _FIRST_LETTER + byte for byte in range(256)}
_TO_BYTES = {code_point: byte for byte, code_point in _TO_LETTERS.items()}

# Enum values from sentencepiece's model format.
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2

_IDS_PER_SLICE = 1 << 20


def encode_texts(
    df: DataFrame, ranks_path: str, text_col: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add a column with the token ids of each full text, without special tokens.

    Null or empty text produces an empty array, and invalid UTF-8 is treated as U+FFFD. Every row is
    encoded independently, including duplicates, and other columns pass through without being read.
    An existing ``output`` column is replaced. Empty input returns an empty DataFrame.
    """
    codec = _broadcast_codec(df, ranks_path)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in text_slices(batch, subwords.SLICE_BYTES):
                ids, offsets = codec.value.encode(texts)
                yield as_lists(ids.view(np.int32), offsets)

    # Mark the UDF nondeterministic so Spark does not rerun it for each expression that uses the ids.
    return df.withColumn(
        output, encode.asNondeterministic()(make_valid_utf8(quoted(text_col)))
    )


def decode_ids(
    df: DataFrame, ranks_path: str, ids_col: str = "token_ids", output: str = "decoded"
) -> DataFrame:
    """Add a binary column with the bytes decoded from each row's token ids.

    A null or empty array decodes to empty bytes, and an array containing a null or unknown id
    decodes to null. An existing ``output`` column is replaced.
    """
    codec = _broadcast_codec(df, ranks_path)

    @arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        slices = iter_row_slices(flatten_list_column(batch)[1], _IDS_PER_SLICE)
        return pa.concat_arrays([codec.value.decode(batch[rows]) for rows in slices])

    return df.withColumn(output, decode(col(quoted(ids_col))))


def _broadcast_codec(df: DataFrame, ranks_path: str):
    configure_python_workers(df.sparkSession)
    codec = ByteBpe(serialise_model(subwords.read_ranks(ranks_path)))
    return df.sparkSession.sparkContext.broadcast(codec)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a sentencepiece model with ranks as ids. The required unknown piece comes last."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("every single byte must have a rank")
    pieces = [
        _encode_message(
            piece=(1, _token_to_piece(token) or "<empty>"), score=(2, -float(rank))
        )
        for rank, token in enumerate(sorted(ranks, key=ranks.get))
    ]
    pieces.append(_encode_message(piece=(1, "<unk>"), type=(3, _UNKNOWN_PIECE)))
    trainer = _encode_message(model_type=(3, _BPE_MODEL), vocab_size=(4, len(pieces)))
    normaliser = _encode_message(
        name=(1, "identity"),
        add_dummy_prefix=(3, False),
        remove_extra_whitespaces=(4, False),
        escape_whitespaces=(5, False),
    )
    specs = _encode_message(trainer_spec=(2, trainer), normalizer_spec=(3, normaliser))
    return b"".join(_encode_field(1, piece) for piece in pieces) + specs


class ByteBpe:
    """A byte-level BPE codec that lazily loads a model built by :func:`serialise_model`."""

    def __init__(self, model: bytes):
        self._model = model
        self._pattern = subwords.split_pattern()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ids(self) -> dict[str, int]:
        ids = list(range(self._processor.unk_id()))
        return dict(zip(self._processor.id_to_piece(ids), ids))

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = ("" if piece == "<empty>" else piece for piece in self._ids)
        return pa.array(
            [piece.translate(_TO_BYTES).encode("latin-1") for piece in pieces]
        )

    @cached_property
    def _memo(self) -> subwords.WordTokenCache:
        return subwords.WordTokenCache(np.diff(unpack(self._tokens)[1]))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        return self._memo.encode(
            *subwords.split_at_word_boundaries(texts), self._tokenise
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_column(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        unknown_positions = np.flatnonzero((ids < 0) | (ids >= len(self._tokens)))
        content, token_offsets = unpack(
            self._tokens.take(ids.clip(0, len(self._tokens) - 1))
        )
        decoded = pack(content, token_offsets[offsets])
        has_unknown_id = np.diff(np.searchsorted(unknown_positions, offsets)) > 0
        return decoded.take(pa.array(np.arange(len(decoded)), mask=has_unknown_id))

    def _tokenise(self, strings: list[str]) -> Iterator[list[int]]:
        pre_tokens = chain.from_iterable(map(self._pattern.findall, strings))
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        merged_ids = self._processor.encode(pieces, num_threads=1)
        # A pre-token in the vocabulary is emitted as one token, even if no merges produce it.
        exact_match_ids = map(self._ids.get, pieces)
        return (
            ids if token_id is None else [token_id]
            for token_id, ids in zip(exact_match_ids, merged_ids)
        )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_LETTERS)


def _encode_message(**fields: tuple[int, object]) -> bytes:
    """Encode a protobuf message from named (field number, value) pairs."""
    return b"".join(
        _encode_field(field_number, value) for field_number, value in fields.values()
    )


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
