"""Read and write a tokenised corpus as binary shards, sorted by ascending ``doc_id``.

Token ids are mapped to their corpus-wide frequency rank, so that the 256 most frequent take one
data byte, and are encoded with :mod:`sirenlake.llm.stream_vbyte`. The folder layout is:

``ranking.u32``
    The token id of each rank, as little-endian uint32.
``shards/*.svb``
    All control bytes, all data bytes, one ``DOCUMENT_DTYPE`` entry per document, and a ``FOOTER``.
``manifest``
    A Parquet table of the shards with their order and token counts. It is committed last.
"""

import os
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sirenlake.llm import stream_vbyte, subwords
from sirenlake.llm.arrays import (
    as_lists,
    flatten_list_column,
    lengths_to_offsets,
    pack,
    iter_row_slices,
    unpack,
)
from sirenlake.llm.counting import COUNTS_SCHEMA, sparse_counts, sum_counts
from sirenlake.llm.files import write_file_atomically
from sirenlake.llm.ordering import sort_in_ranges, sum_preceding_partitions
from sirenlake.llm.tasks import configure_python_workers
from sirenlake.llm.texts import Texts, text_slices
from sirenlake.sources.filesystem import FileSystem, literal_path
from sirenlake.sources.scratch import StagedFrame, stage_table
from sirenlake.workers import resolve_filesystem

DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("no_id", "?"), ("tokens", "<u4"), ("data_bytes", "<u4")]
)
# Control byte count, data byte count, document count, magic bytes.
FOOTER = struct.Struct("<QQQ8s")
MAGIC = b"SVBTOK01"
SHARD_BYTES = 64 << 20

_SHARD_SCHEMA = "file_name string, n_documents long, n_tokens long, start_in_range long"
_COUNTS_TYPE = pa.list_(pa.struct({"id": pa.int64(), "n": pa.int64()}))
_TOKENIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.binary(), "counts": _COUNTS_TYPE}
)
_IDS_PER_SLICE = 1 << 18
_MAX_RANGES_PER_SHARD = 64
_SAMPLES_PER_RANGE = 100


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenise each ``text`` in full, append ``eos_token_id`` and write to a new ``folder``.

    Special token strings in the input are treated as plain text. A null or empty text produces
    only the EOS token. Null ``doc_id`` values sort first, and rows with duplicate ids are all
    written, ordered deterministically by content. Other columns are ignored. Empty input produces
    a folder with no shards. A shard rolls over once it reaches ``shard_bytes``, always at a
    document boundary. Raises ``FileExistsError`` if the folder already holds a committed corpus.
    """
    spark = documents.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(folder)
    configure_python_workers(spark)
    encoder = _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), eos_token_id)
    tokenised = stage_table(_tokenise(documents, encoder), documents=count("ids"))
    token_counts = sum_counts(
        tokenised.frame.select(inline("counts")), encoder.id_count
    )
    ranking = np.argsort(-token_counts, kind="stable").astype("<u4")

    fs.make_folder(f"{folder}/shards")
    sorted_df = _encode_and_sort(tokenised, ranking, encoder.dtype, shard_bytes)
    shards_df = _write_shards(sorted_df, fs.qualified(f"{folder}/shards"), shard_bytes)
    with fs.temporary_folder(f"{folder}/_") as staging_dir:
        shards_df.withColumn("range", spark_partition_id()).write.parquet(
            f"{staging_dir}/manifest"
        )
        fs.write_bytes(f"{staging_dir}/ranking.u32", ranking.tobytes())
        fs.replace(f"{staging_dir}/ranking.u32", f"{folder}/ranking.u32")
        fs.rename(f"{staging_dir}/manifest", f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values,
    which Spark copies in bulk instead of element by element.
    """
    configure_python_workers(spark)
    location = FileSystem(spark, folder).qualified(folder)
    reader = spark.read.schema(f"{_SHARD_SCHEMA}, range int")
    manifest_df = reader.parquet(literal_path(f"{folder}/manifest"))
    start = col("start_in_range") + sum_preceding_partitions(
        manifest_df, "range", "n_tokens"
    )
    build_column, ids_type = (pack, "binary") if packed else (as_lists, "array<int>")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(location)
        with fs.open_input_file(f"{path}/ranking.u32") as stream:
            ranking = np.frombuffer(stream.read(), "<i4")
        for batch in batches:
            for shard in batch.to_pylist():
                with fs.open_input_file(
                    f"{path}/shards/{shard['file_name']}"
                ) as stream:
                    yield from _read_shard(
                        stream, ranking, shard["start"], build_column
                    )

    shards_df = manifest_df.select("file_name", start.alias("start"))
    return shards_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, f"doc_id long, start long, token_ids {ids_type}"
    )


class _Encoder:
    """Wrapper around a Hugging Face tokenizer that appends ``eos_token_id`` to every text.

    Plain byte-level tokenizers use a cache so each distinct word is tokenised once. All other
    tokenizers process the full texts.
    """

    def __init__(self, tokenizer_json: str, eos_token_id: int):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._definition = tokenizer_json
        self._end_id = eos_token_id
        self.id_count = max(eos_token_id, *vocabulary.values()) + 1
        self.dtype = np.min_scalar_type(self.id_count - 1)
        self._memo = None
        if (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and set(ByteLevel.alphabet()) <= set(vocabulary)
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        ):
            tokens = map(tokenizer.id_to_token, range(self.id_count))
            self._memo = subwords.WordTokenCache([len(token or "") for token in tokens])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Texts) -> pa.Array:
        if self._memo:
            ids, offsets = self._memo.encode(
                *subwords.split_at_word_boundaries(texts), self._tokenise
            )
        else:
            full_texts = [
                texts.content[start:end].decode()
                for start, end in pairwise(texts.offsets)
            ]
            ids, offsets = flatten_list_column(
                pa.array(self._tokenise(full_texts), pa.list_(pa.uint32()))
            )
        ids_with_eos = np.insert(
            np.asarray(ids).astype(self.dtype), offsets[1:], self._end_id
        )
        return pack(ids_with_eos, offsets + np.arange(len(offsets)))

    def _tokenise(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _tokenise(documents: DataFrame, encoder: _Encoder) -> DataFrame:
    """Return the token ``ids`` of each document, plus one row per task with only token ``counts``."""
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(broadcast_encoder.value.id_count, np.int64)
        for batch in batches:
            for row_slice, texts in text_slices(batch["text"], subwords.SLICE_BYTES):
                ids = broadcast_encoder.value.encode(texts)
                counts += np.bincount(
                    unpack(ids, broadcast_encoder.value.dtype)[0], minlength=len(counts)
                )
                null_counts = pa.nulls(len(ids), _COUNTS_TYPE)
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], ids, null_counts],
                    schema=_TOKENIZED_SCHEMA,
                )
        totals = as_lists(
            sparse_counts(counts).to_struct_array(), [0, np.count_nonzero(counts)]
        )
        yield pa.record_batch([[None], [None], totals], schema=_TOKENIZED_SCHEMA)

    texts_df = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    schema = f"doc_id long, ids binary, counts array<struct<{COUNTS_SCHEMA}>>"
    return texts_df.mapInArrow(tokenise_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _encode_and_sort(
    tokenised: StagedFrame, ranking: np.ndarray, dtype: np.dtype, shard_bytes: int
) -> DataFrame:
    tokens_df = tokenised.frame.drop("counts").where(col("ids").isNotNull())
    rank_of_id = np.argsort(ranking).astype(dtype)
    shuffle_partitions = int(
        tokens_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_ranges = (
        tokenised.column_bytes["ids"] * _MAX_RANGES_PER_SHARD // shard_bytes + 1
    )
    n_ranges = min(shuffle_partitions, max_ranges)
    sample_fraction = min(
        1.0, _SAMPLES_PER_RANGE * n_ranges / max(tokenised.totals["documents"], 1)
    )
    encoded_df = _code(tokens_df, rank_of_id, dtype)
    sample_df = _code(tokens_df.sample(sample_fraction, seed=0), rank_of_id, dtype)
    # The persisted row number breaks ties, so a skewed doc_id can span multiple range partitions.
    return sort_in_ranges(encoded_df, sample_df, ["doc_id", "digest", "row"], n_ranges)


def _code(tokenised: DataFrame, rank_of_id: np.ndarray, dtype: np.dtype) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(
                unpack(batch["ids"], dtype)[1], _IDS_PER_SLICE
            ):
                ids, offsets = unpack(batch["ids"][row_slice], dtype)
                encoded = stream_vbyte.encode(rank_of_id.take(ids), offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "row": batch["row"][row_slice],
                        "n_tokens": np.diff(offsets),
                        "control": pack(encoded.control, encoded.control_offsets),
                        "data": pack(encoded.data, encoded.data_offsets),
                    }
                )

    schema = "doc_id long, row long, n_tokens long, control binary, data binary"
    return tokenised.mapInArrow(encode_partition, schema).withColumn(
        "digest", xxhash64("control", "data")
    )


def _write_shards(sorted_df: DataFrame, location: str, shard_bytes: int) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for shard_number, shard_batches in enumerate(
            _group_into_shards(batches, shard_bytes)
        ):
            index = np.concatenate(
                [_build_shard_index(batch) for batch in shard_batches]
            )
            file_name = write_file_atomically(
                location,
                shard_number,
                ".svb",
                _build_shard_sections(shard_batches, index),
            )
            n_tokens = int(index["tokens"].sum(dtype=np.int64))
            yield pa.record_batch(
                [[file_name], [len(index)], [n_tokens], [token_offset]],
                ["file_name", "n_documents", "n_tokens", "start_in_range"],
            )
            token_offset += n_tokens

    return sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA)


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    shard_batches, remaining_bytes = [], shard_bytes
    for batch in batches:
        while len(batch):
            offsets = unpack(batch["data"])[1]
            n_rows = min(int(np.searchsorted(offsets, remaining_bytes)), len(batch))
            shard_batches.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - offsets[n_rows]
            if remaining_bytes <= 0:
                yield shard_batches
                shard_batches, remaining_bytes = [], shard_bytes
    if shard_batches:
        yield shard_batches


def _build_shard_index(encoded_batch: pa.RecordBatch) -> np.ndarray:
    index = np.empty(len(encoded_batch), DOCUMENT_DTYPE)
    index["doc_id"] = encoded_batch["doc_id"].fill_null(0).to_numpy()
    index["no_id"] = encoded_batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    index["tokens"] = encoded_batch["n_tokens"].to_numpy()
    index["data_bytes"] = np.diff(unpack(encoded_batch["data"])[1])
    return index


def _build_shard_sections(pieces: list[pa.RecordBatch], index: np.ndarray) -> list:
    control = [unpack(batch["control"])[0] for batch in pieces]
    data = [unpack(batch["data"])[0] for batch in pieces]
    footer = FOOTER.pack(sum(map(len, control)), sum(map(len, data)), len(index), MAGIC)
    return [*control, *data, index.tobytes(), footer]


def _read_shard(
    stream: pa.NativeFile,
    ranking: np.ndarray,
    start: int,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> Iterator[pa.RecordBatch]:
    footer = stream.read_at(FOOTER.size, stream.size() - FOOTER.size)
    control_bytes, data_bytes, n_documents, magic = FOOTER.unpack(footer)
    if magic != MAGIC:
        raise ValueError("not a whole token shard")
    index_buffer = stream.read_at(
        n_documents * DOCUMENT_DTYPE.itemsize, control_bytes + data_bytes
    )
    index = np.frombuffer(index_buffer, DOCUMENT_DTYPE)
    token_counts = index["tokens"].astype(np.int64)
    token_offsets = lengths_to_offsets(token_counts)
    control_offsets = stream_vbyte.control_offsets(token_counts)
    data_offsets = control_bytes + lengths_to_offsets(index["data_bytes"])

    def read_section(offsets: np.ndarray, row_slice: slice) -> bytes:
        return stream.read_at(
            offsets[row_slice.stop] - offsets[row_slice.start], offsets[row_slice.start]
        )

    for row_slice in iter_row_slices(token_offsets, _IDS_PER_SLICE):
        control = np.frombuffer(read_section(control_offsets, row_slice), np.uint8)
        ranks = stream_vbyte.decode(
            control, read_section(data_offsets, row_slice), token_counts[row_slice]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"][row_slice].copy(),
                    mask=index["no_id"][row_slice].copy(),
                ),
                "start": start + token_offsets[row_slice],
                "token_ids": build_column(
                    ranking.take(ranks), lengths_to_offsets(token_counts[row_slice])
                ),
            }
        )
