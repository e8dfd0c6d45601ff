"""Distribute code and small files to current and future executors through the shared checkpoint directory."""

import io
import weakref
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from lapsewise.sources.files import Location
from lapsewise.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIPPING_LOCK = Lock()
_shipped_contexts = weakref.WeakSet()


def _write_to_shared_storage(
    spark: SparkSession, purpose: str, suffix: str, content: bytes
) -> str:
    target = Location(spark, new_scratch_path(spark, purpose) + suffix)
    target.write_bytes(content)
    return target.qualified()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    context = spark.sparkContext
    with _SHIPPING_LOCK:
        if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(_PACKAGE_DIR.parent)),
                    module_path.read_bytes(),
                )
        context.addPyFile(
            _write_to_shared_storage(
                spark, _PACKAGE_DIR.name, ".zip", zip_buffer.getvalue()
            )
        )
        _shipped_contexts.add(context)


def ship_file(spark: SparkSession, purpose: str, suffix: str, content: bytes) -> str:
    """Distribute `content` to each executor as a local file, and return the file name to pass to `SparkFiles.get`."""
    path = _write_to_shared_storage(spark, purpose, suffix, content)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]
