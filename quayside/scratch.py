"""Intermediate results, kept as Parquet under ``spark.checkpoint.dir`` so that they outlive any executor."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import ConfigurationError
from quayside.sources.storage import Folder

# Stack of active scopes. Process-wide rather than thread-local, because streaming queries write from their own threads.
_scopes: list[Folder] = []


@lru_cache(maxsize=4)
def _get_shared_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        location = f"file:{tempfile.mkdtemp(prefix='quayside-')}"
    return Folder.at(spark, location)


class Scratch:
    """A uniquely named scratch directory. As a context manager, it deletes only that directory on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = (
            _scopes[-1] if _scopes else _get_shared_root(spark)
        ) / f"quayside-{uuid.uuid4().hex}"

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        with suppress(FileNotFoundError):
            self.folder.filesystem.delete_dir(self.folder.path)

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write ``rows`` to Parquet and read them back to truncate lineage. ``options`` are passed to the writer."""
        location = (self.folder / uuid.uuid4().hex).uri
        rows.write.options(**options).parquet(location)
        return self.spark.read.schema(rows.schema).parquet(location)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for later reads via :meth:`Scratch.keep`. The files last until the active scope exits."""
    return Scratch(rows.sparkSession).keep(rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created in this scope on exit. Data outside any scope is retained, like a checkpoint."""
    with Scratch(spark) as scratch:
        _scopes.append(scratch.folder)
        try:
            yield
        finally:
            _scopes.pop()
