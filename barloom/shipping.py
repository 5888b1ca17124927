"""Distribute this package to executors for the few jobs whose tasks run Python."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from barloom.sources.files import HadoopDirectory

PACKAGE_FILE = "barloom-tasks.zip"
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package once per application so executors can import it without installing it."""
    with _SHIPPING_LOCK:
        if any(
            name.endswith(f"/{PACKAGE_FILE}") for name in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        temp_dir = HadoopDirectory.temporary(spark)
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _sources(files("barloom"), "barloom"):
                archive.writestr(name, source)
        temp_dir.create(PACKAGE_FILE, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{temp_dir.uri}/{PACKAGE_FILE}")


def _sources(directory: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
