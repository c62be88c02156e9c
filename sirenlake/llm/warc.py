"""Read and write web pages as WARC 1.1 files, with an index of record offsets.

Each record is a separate gzip member, which allows random access and isolates corruption.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from sirenlake.llm.arrays import lengths_to_offsets
from sirenlake.llm.files import write_file_atomically
from sirenlake.llm.tasks import configure_python_workers
from sirenlake.llm.texts import PUNCTUATION
from sirenlake.sources.filesystem import FileSystem, literal_path
from sirenlake.workers import resolve_filesystem

FILE_BYTES = 64 << 20
INDEX_SCHEMA = "file_name string, offset long, length long, page_id long, url string"

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_INDEX_ENTRY_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})


class CorruptRecordError(ValueError):
    """Raised when the input bytes are not exactly one complete, valid record."""


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = FILE_BYTES,
    compression_level: int = 4,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder`` and return its index.

    Each task writes its own partition without a shuffle, rolling over at a record boundary once a
    file reaches ``file_bytes``. Null HTML produces an empty record, and a missing URL is written as
    ``about:blank``. URL characters not allowed in a header are percent-encoded. Every row becomes a
    record, including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces no WARC files. Raises ``FileExistsError`` if the folder already has an index.
    """
    spark = pages.sparkSession
    configure_python_workers(spark)
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/index"):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    location = fs.qualified(folder)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for file_number in count():
            records, index_entries, buffered_bytes = [], [], 0
            for page in rows:
                records.append(
                    zlib.compress(
                        _serialise_record(warc_date, **page),
                        compression_level,
                        _GZIP_WBITS,
                    )
                )
                index_entries.append(
                    {name: page[name] for name in _INDEX_ENTRY_SCHEMA.names}
                )
                buffered_bytes += len(records[-1])
                if buffered_bytes >= file_bytes:
                    break
            if not records:
                return
            file_name = write_file_atomically(
                location, file_number, ".warc.gz", records
            )
            lengths = np.array([len(record) for record in records])
            positions = {
                "file_name": [file_name] * len(records),
                "offset": lengths_to_offsets(lengths)[:-1],
            }
            metadata = pa.RecordBatch.from_pylist(index_entries, _INDEX_ENTRY_SCHEMA)
            yield pa.record_batch(
                {
                    **positions,
                    "length": lengths,
                    "page_id": metadata["page_id"],
                    "url": metadata["url"],
                }
            )

    numbered_df = pages.select(
        monotonically_increasing_id().alias("row"),
        col("page_id").cast("long"),
        "url",
        col("html").cast("binary"),
    )
    with fs.temporary_folder(f"{folder}/_") as staging_dir:
        numbered_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
            f"{staging_dir}/index"
        )
        fs.rename(f"{staging_dir}/index", f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(literal_path(f"{folder}/index"))


def read_warc(index: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the records in ``index``, failing on corrupt ones."""
    configure_python_workers(index.sparkSession)
    location = FileSystem(index.sparkSession, folder).qualified(folder)

    def read_records(index_entries: pa.Table) -> pa.Table:
        fs, path = resolve_filesystem(f"{location}/{index_entries['file_name'][0]}")
        index_entries = index_entries.sort_by("offset")
        with fs.open_input_file(path) as stream:
            byte_ranges = zip(
                index_entries["length"].to_pylist(), index_entries["offset"].to_pylist()
            )
            records = [
                parse_record(stream.read_at(*byte_range)) for byte_range in byte_ranges
            ]
        urls = pa.array(
            [headers.get("warc-target-uri") for headers, _ in records], pa.string()
        )
        blocks = [block for _, block in records]
        return pa.table(
            {"page_id": index_entries["page_id"], "url": urls, "html": blocks}
        )

    entries_by_file = index.select("file_name", "offset", "length", "page_id").groupBy(
        "file_name"
    )
    records_df = entries_by_file.applyInArrow(
        read_records, "page_id long, url string, html binary"
    )
    return records_df.withColumn("html", col("html").cast("string"))


def parse_record(compressed: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress and validate a record, returning its headers (lowercase keys) and content block."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        header, _, body = decompressor.decompress(compressed).partition(_BLANK_LINE)
    except zlib.error as error:
        raise CorruptRecordError(str(error)) from error
    if (
        not decompressor.eof
        or decompressor.unused_data
        or not header.startswith(b"WARC/")
    ):
        raise CorruptRecordError("not exactly one gzip member that holds a record")
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    block = body.removesuffix(_BLANK_LINE)
    if headers.get("content-length") != str(len(block)):
        raise CorruptRecordError("the block does not have its stated length")
    return headers, block


def _serialise_record(
    warc_date: str, row: int, page_id: int | None, url: str | None, html: bytes | None
) -> bytes:
    block = html or b""
    target_uri = quote(url or "about:blank", safe=PUNCTUATION)
    digest = hashlib.sha256(block).hexdigest()
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{target_uri} {warc_date} {page_id} {row} {digest}"
    )
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {warc_date}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(block)}"
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE
