"""Read and write individual files on shared storage.

Spark's writers generate their own file names and use one schema for all files. Chunks and raw objects need fixed
names and per-file schemas, so tasks access them through Arrow's file systems (local, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import errno
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from quayside.errors import InputError, ConfigurationError

_URI = re.compile(
    r"(?P<scheme>[a-zA-Z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_S3_SCHEMES = ("s3", "s3a", "s3n")
# Hadoop ``fs.s3a.*`` settings whose values pass through unchanged, mapped to their Arrow option names.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class Folder:
    """A directory accessible to all executors. Spark addresses it by ``uri``; files are identified by relative keys."""

    uri: str
    filesystem: fs.FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        """Resolve a location as Spark does, using the session's default file system if it has no scheme."""
        uri = (
            location
            if _URI.fullmatch(location)
            else _resolve_on_default_filesystem(spark, location)
        )
        scheme, authority, path = _URI.fullmatch(uri).groups(default="")
        path = path.rstrip("/")
        if scheme == "file":
            return cls(f"file:{path}", fs.LocalFileSystem(), path)
        if scheme in _S3_SCHEMES:
            return cls(
                uri.rstrip("/"),
                fs.S3FileSystem(**s3_options(spark, authority)),
                authority + path,
            )
        filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        return cls(uri.rstrip("/"), filesystem, root.rstrip("/") + path)

    def __truediv__(self, key: str) -> Folder:
        return Folder(f"{self.uri}/{key}", self.filesystem, self._path_of(key))

    def _path_of(self, key: str) -> str:
        if ".." in key.split("/"):
            raise InputError(f"the key {key!r} points outside {self.uri}")
        return f"{self.path}/{key}"

    def key_of(self, entry: fs.FileInfo) -> str:
        """Return the relative key of a listed file or directory."""
        return entry.path[len(self.path) :].lstrip("/")

    def entries(self, key: str = "", recursive: bool = False) -> list[fs.FileInfo]:
        """List this directory or its subdirectory ``key``. Return an empty list if it does not exist."""
        selector = fs.FileSelector(
            self._path_of(key).rstrip("/"), allow_not_found=True, recursive=recursive
        )
        return self.filesystem.get_file_info(selector)

    def info(self, key: str) -> fs.FileInfo:
        """Return a file's status. ``is_file`` is false if the file is missing or its name is too long for the store."""
        try:
            return self.filesystem.get_file_info(self._path_of(key))
        except OSError as error:
            if not is_name_too_long(error):
                raise
            return fs.FileInfo(self._path_of(key), fs.FileType.NotFound)

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for random access."""
        return self.filesystem.open_input_file(self._path_of(key))

    def read(self, key: str) -> bytes:
        """Read an entire file as bytes."""
        with self.open(key) as source:
            return source.read()

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``key``."""
        path = self._path_of(key)
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        self.filesystem.create_dir(parent)
        with self.filesystem.open_output_stream(temp_path, compression=None) as sink:
            yield sink
        self.filesystem.move(temp_path, path)

    def write(self, key: str, content: bytes) -> None:
        """Write ``content`` as a complete file."""
        with self.create(key) as sink:
            sink.write(content)

    def move(self, key: str, target: Folder) -> None:
        """Move a file to the same key in another directory on the same file system."""
        destination = target._path_of(key)
        self.filesystem.create_dir(posixpath.dirname(destination))
        self.filesystem.move(self._path_of(key), destination)


def s3_options(spark: SparkSession, bucket: str) -> dict[str, str | bool]:
    """Translate the session's ``fs.s3a.*`` settings for a bucket into Arrow ``S3FileSystem`` options."""

    def get_setting(name: str) -> str:
        return _get_hadoop_setting(
            spark, f"fs.s3a.bucket.{bucket}.{name}"
        ) or _get_hadoop_setting(spark, f"fs.s3a.{name}")

    options = {
        option: value
        for name, option in _S3_SETTINGS.items()
        if (value := get_setting(name))
    }
    scheme, _, endpoint = get_setting("endpoint").rstrip("/").rpartition("://")
    options["scheme"] = scheme or (
        "http" if get_setting("connection.ssl.enabled").lower() == "false" else "https"
    )
    if endpoint:
        options["endpoint_override"] = endpoint
        options["force_virtual_addressing"] = (
            get_setting("path.style.access").lower() != "true"
        )
    elif "region" not in options:
        options["region"] = fs.resolve_s3_region(bucket)
    return options


def is_name_too_long(error: OSError) -> bool:
    """Return whether a file system or object store rejected a name as too long."""
    return error.errno == errno.ENAMETOOLONG or "KeyTooLong" in str(error)


def is_temp_file(entry: fs.FileInfo) -> bool:
    """Return whether an entry is a temporary file from an incomplete :meth:`Folder.create` write."""
    return entry.base_name.startswith(".") and entry.base_name.endswith(".draft")


def _get_hadoop_setting(spark: SparkSession, name: str) -> str:
    """Look up a setting in the session, then Hadoop, defaulting to empty. Avoids ``SET``, which redacts credentials."""
    return spark.conf.get(
        name, None
    ) or spark.sparkContext._jsc.hadoopConfiguration().getTrimmed(name, "")


def _resolve_on_default_filesystem(spark: SparkSession, location: str) -> str:
    default_fs = _get_hadoop_setting(spark, "fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ConfigurationError(f"give {location!r} as an absolute path or a URI")
    return default_fs.rstrip("/") + location
