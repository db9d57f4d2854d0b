"""Distributed file discovery that returns a DataFrame.

Listing runs on executors, so no single process holds the full list. Unlike Spark's file sources, it includes empty
files and names that start with an underscore, which audits must report.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.frames import get_parallelism
from quayside.functions.parsing import is_full_match
from quayside.sources.storage import Folder, is_temp_file
from quayside.sources.tasks import map_files

LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp_ntz"
_GLOB_TOKEN = re.compile(r"\[[^\]]+\]|\{[^}]*\}|.", re.DOTALL)


@dataclass(frozen=True)
class Glob:
    """An object key pattern supporting ``*``, ``?``, ``[a-z]`` and ``{a,b}``. Wildcards never match a slash."""

    pattern: str

    @classmethod
    def split_path(cls, path: str) -> tuple[str, Glob]:
        """Split a path into the base directory before its first wildcard and a glob relative to that directory."""
        path = path.rstrip("/") if "/" in path.rstrip("/") else f"./{path.rstrip('/')}"
        base_dir = cls(path).fixed_folder
        return base_dir or "/", cls(path[len(base_dir) + 1 :])

    @property
    def fixed_folder(self) -> str:
        """The longest directory prefix without wildcards, where listing starts."""
        segments = self.pattern.split("/")[:-1]
        return "/".join(
            takewhile(lambda segment: not re.search(r"[*?\[{]", segment), segments)
        )

    def selects(self, key: Column) -> Column:
        """Return whether the pattern matches the key or its immediate parent directory."""
        return is_full_match(key, f"{_glob_to_regex(self.pattern)}(?:/[^/]*)?")


def _glob_to_regex(pattern: str) -> str:
    def translate(token: str) -> str:
        if len(token) == 1:
            return {"*": "[^/]*", "?": "[^/]"}.get(token) or re.escape(token)
        if token.startswith("{"):
            return (
                "(?:"
                + "|".join(_glob_to_regex(choice) for choice in token[1:-1].split(","))
                + ")"
            )
        return "(?!/)" + token.replace("[!", "[^", 1)

    return "".join(translate(token) for token in _GLOB_TOKEN.findall(pattern))


def list_files(
    spark: SparkSession, folder: Folder, prefix: str = "", fan_out_depth: int = 1
) -> DataFrame:
    """Recursively list the files under ``folder/prefix``, with keys relative to ``folder``.

    Subdirectories ``fan_out_depth`` levels below ``folder`` are listed in parallel.
    """
    schema = StructType.fromDDL(LISTING_SCHEMA)

    def to_listing_rows(entries: list[fs.FileInfo]) -> Iterator[dict]:
        for entry in entries:
            if entry.is_file and not is_temp_file(entry):
                key = folder.key_of(entry)
                yield {
                    "object_key": key,
                    "size_bytes": entry.size,
                    "modified_at": entry.mtime_ns // 1000,
                }

    def list_top_levels(key: str) -> Iterator[dict]:
        if (key.count("/") + 1 if key else 0) >= fan_out_depth:
            yield {"object_key": key}
            return
        entries = folder.entries(key)
        yield from to_listing_rows(entries)
        for entry in entries:
            if entry.type == fs.FileType.Directory:
                yield from list_top_levels(folder.key_of(entry))

    def expand_directory(entry: dict) -> Iterator[dict]:
        if entry["size_bytes"] is None:
            yield from to_listing_rows(
                folder.entries(entry["object_key"], recursive=True)
            )
        else:
            yield entry

    top_level_entries = map_files(
        spark.range(1, numPartitions=1), lambda _: list_top_levels(prefix), schema
    )
    return map_files(
        top_level_entries.repartition(get_parallelism(spark), "object_key"),
        expand_directory,
        schema,
    )


def find_files(spark: SparkSession, folder: Folder, glob: Glob) -> DataFrame:
    """List the files under ``folder`` that match ``glob``."""
    files = list_files(spark, folder, glob.fixed_folder, glob.pattern.count("/"))
    return files.filter(glob.selects(col("object_key")))


def write_files(files: DataFrame, folder: Folder) -> None:
    """Write each row's ``object_bytes`` to its ``object_key``, in the same task that read the row."""

    def write_file(row: dict) -> list[dict]:
        folder.write(row["object_key"], row["object_bytes"])
        return []

    contents = files.select("object_key", "object_bytes")
    map_files(contents, write_file, contents.schema).write.format("noop").mode(
        "append"
    ).save()
