"""Atomic binary file writes from Spark tasks to a shared directory."""

from collections.abc import Sequence
from uuid import uuid4

import xxhash
from pyspark import TaskContext

from sirenlake.workers import resolve_filesystem


def write_file_atomically(
    output_dir: str, file_index: int, suffix: str, chunks: Sequence[bytes]
) -> str:
    """Write file number ``file_index`` for the current task and return its name.

    The write is atomic and the file name includes a content hash, so a retried task either rewrites
    an identical file or creates a separate one. It never overwrites a file with different content.
    Readers use a manifest committed by Spark, which lists only the files from successful tasks.
    """
    filesystem, path = resolve_filesystem(output_dir)
    temp_path = f"{path}/.{uuid4().hex}"
    hasher = xxhash.xxh3_64()
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            hasher.update(chunk)
            stream.write(chunk)
    file_name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{hasher.hexdigest()}{suffix}"
    filesystem.move(temp_path, f"{path}/{file_name}")
    return file_name
