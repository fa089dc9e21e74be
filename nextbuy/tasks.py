"""Helpers for distributing this package to executors and tuning Python workers."""

import gc
import io
import threading
import zipfile
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from nextbuy.session import is_local
from nextbuy.sources.files import Location, ScratchFolder
from nextbuy.sources.scratch import get_checkpoint_dir

_ARCHIVE_NAME = "nextbuy-tasks.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, files(__package__), __package__)
        location = _get_archive_dir(spark) / _ARCHIVE_NAME
        location.write_bytes(buffer.getvalue())
        sc.addPyFile(location.uri)


@cache
def settle_worker() -> None:
    """Exclude all existing objects from garbage collection, once per Python worker.

    Workers run a full collection after every task. Scanning pandas and Arrow objects takes longer
    than a short task itself, and training runs hundreds of short tasks.
    """
    gc.freeze()


def _get_archive_dir(spark: SparkSession) -> Location:
    """Return a shared scratch directory, or one under the SparkFiles root in local mode."""
    if is_local(spark):
        return Location(spark, Path(SparkFiles.getRootDirectory(), "outgoing").as_uri())
    return ScratchFolder(get_checkpoint_dir(spark))


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
