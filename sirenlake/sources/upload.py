"""Copy existing files into the raw folder byte for byte, and list folder contents."""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, udf

from sirenlake.sources.filesystem import FileSystem
from sirenlake.sources.splits import max_split_bytes
from sirenlake.workers import resolve_filesystem, ship_package

_BUFFER_BYTES = 8 << 20

# Matches the checksum sidecar files that Hadoop writes next to local files.
_SIDECAR = re.compile(r"\..+\.crc", re.DOTALL)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files non-recursively as ``file_name``, ``size_bytes`` and ``folder_bytes``.

    Only metadata is read, and empty files are included. Given a file path, list just that file.
    """
    filesystem, path = resolve_filesystem(FileSystem(spark, folder).qualified(folder))
    path_info = filesystem.get_file_info(path)
    entries = (
        [path_info]
        if path_info.is_file
        else filesystem.get_file_info(fs.FileSelector(path))
    )
    files = [
        entry
        for entry in entries
        if entry.is_file and not _SIDECAR.fullmatch(entry.base_name)
    ]
    listing = {
        "file_name": pa.array([file.base_name for file in files], pa.string()),
        "size_bytes": pa.array([file.size for file in files], pa.int64()),
    }
    total_bytes = lit(sum(file.size for file in files)).cast("long")
    return spark.createDataFrame(pa.table(listing)).withColumn(
        "folder_bytes", total_bytes
    )


def upload_files(spark: SparkSession, source: str, raw_dir: str) -> None:
    """Copy a file, or a folder's top-level files, into ``raw_dir``.

    ``source`` must be readable by all tasks. Names and bytes are preserved regardless of format,
    and no content is shuffled. On a shared mount, large files are copied in parallel by byte range.
    Other file systems use one writer per file. Files are staged next to the raw folder and renamed
    into it, so readers never see a partial file and reruns are idempotent.
    """
    ship_package(spark)
    files_df = list_folder(spark, source)
    source = FileSystem(spark, source).qualified(source)
    source_fs, path = resolve_filesystem(source)
    source_dir = (
        source.rpartition("/")[0] if source_fs.get_file_info(path).is_file else source
    )
    target_fs = FileSystem(spark, raw_dir)
    raw_dir, is_mounted = target_fs.qualified(raw_dir), target_fs.is_mounted
    target_fs.make_folder(raw_dir)

    range_bytes = lit(max_split_bytes(spark)) if is_mounted else col("size_bytes") + 1
    offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), range_bytes.cast("long")
    )
    ranges_df = files_df.withColumn("start", explode(offsets)).withColumn(
        "length", least(range_bytes, col("size_bytes") - col("start"))
    )
    with target_fs.temporary_folder(
        f"{raw_dir.rpartition('/')[0]}/_landing-"
    ) as staging_dir:

        def copy_part(part: Row) -> None:
            target = f"{staging_dir}/{part.file_name}"
            with (
                _open_at(target, part.start) if is_mounted else _create(target)
            ) as output:
                for block in _blocks(
                    f"{source_dir}/{part.file_name}", part.start, part.length
                ):
                    output.write(block)

        ranges_df.repartition(max(ranges_df.count(), 1)).foreach(copy_part)
        files_df.foreach(lambda file: _move(file, staging_dir, raw_dir))


def with_content_checksums(files_df: DataFrame, folder: str) -> DataFrame:
    """Add each file's ``content_bytes`` and ``content_crc32``, decompressing ``.gz`` files."""
    spark = files_df.sparkSession
    ship_package(spark)
    folder = FileSystem(spark, folder).qualified(folder)

    @udf("content_bytes long, content_crc32 long", useArrow=False)
    def checksum(name: str) -> tuple[int, int]:
        filesystem, path = resolve_filesystem(f"{folder}/{name}")
        size = crc = 0
        with filesystem.open_input_stream(
            path, "gzip" if name.endswith(".gz") else None
        ) as stream:
            while block := stream.read(_BUFFER_BYTES):
                size, crc = size + len(block), zlib.crc32(block, crc)
        return size, crc

    checksums_df = files_df.withColumn("content", checksum("file_name"))
    return checksums_df.select(*files_df.columns, "content.*")


def _blocks(location: str, start: int, length: int) -> Iterator[bytes]:
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_file(path) as stream:
        for offset in range(start, start + length, _BUFFER_BYTES):
            yield stream.read_at(min(_BUFFER_BYTES, start + length - offset), offset)


def _open_at(location: str, start: int):
    """Open a mounted file for writing at ``start``, without truncating other tasks' byte ranges."""
    path = resolve_filesystem(location)[1]
    open(path, "ab").close()
    stream = open(path, "r+b")
    stream.seek(start)
    return stream


def _create(location: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_output_stream(path, compression=None)


def _move(file: Row, source_dir: str, target_dir: str) -> None:
    """Verify a staged file's size and move it into place. Safe to retry if it was already moved."""
    filesystem, source = resolve_filesystem(f"{source_dir}/{file.file_name}")
    target = resolve_filesystem(f"{target_dir}/{file.file_name}")[1]
    source_info, target_info = filesystem.get_file_info([source, target])
    if (source_info if source_info.is_file else target_info).size != file.size_bytes:
        raise OSError(
            f"the copy of {file.file_name} does not have {file.size_bytes:,} bytes"
        )
    if source_info.is_file:
        filesystem.move(source, target)
