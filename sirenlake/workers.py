"""Helpers for shipping this package to executors and accessing shared storage from tasks."""

import zipfile
from pathlib import Path
from threading import Lock
from urllib.parse import quote

from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parent
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, once per application.

    Spark stores the archive with the application's other files and distributes it to all executors,
    including those added later. If the package was itself imported from an archive, it has already
    been shipped with ``--py-files``.
    """
    with _SHIP_LOCK:
        path = Path(SparkFiles.getRootDirectory(), "packed", "sirenlake-code.zip")
        if path.exists() or not _PACKAGE_DIR.is_dir():
            return
        path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(
            path, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(str(path))


def resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
