"""Folder operations and atomic publishing on any file system that Spark supports."""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore.
_STAGING_DIR = "_staging"
_METADATA_FILE = "_note.json"
_CONCAT_CAPABILITY = "fs.capability.paths.concat"

# Paths that this process has published as disposable and has not deleted yet.
_disposable: set[str] = set()


class Folder:
    """A Hadoop path with the operations that jobs need beyond Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str, fs: Any = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = fs or self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self._files)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that start with the regex `pattern` and have no comma."""
        if not self.exists():
            return []
        # Fetch the listing as a single "{path,path}" string because each JVM call is slow.
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(re.findall(rf"/({pattern}[^/,]*)(?=,[\w+.-]+:/|}}$)", listing))

    def numbered(self, prefix: str) -> list[int]:
        """Return the integer suffixes of subfolders named `<prefix><N>`, in ascending order."""
        suffixes = (name.removeprefix(prefix) for name in self.names(re.escape(prefix)))
        return sorted(
            int(suffix) for suffix in suffixes if re.fullmatch(r"-?\d+", suffix)
        )

    @contextmanager
    def publishing(self, name: str, disposable: bool = False) -> Iterator["Folder"]:
        """Yield a staging folder and, on success, rename it to the subfolder `name`.

        Readers never see a partial write, and existing data is never overwritten.
        """
        staging_dir = self / f"{_STAGING_DIR}/{uuid.uuid4().hex}"
        yield staging_dir
        self.adopt(staging_dir, name, disposable)

    def adopt(self, source: "Folder", name: str, disposable: bool = False) -> None:
        """Atomically move a staged file or folder into this folder as the new entry `name`."""
        if not self.try_adopt(source, name, disposable):
            raise FileExistsError(
                f"cannot publish {self.path}/{name}: is another job writing?"
            )

    def try_adopt(self, source: "Folder", name: str, disposable: bool = False) -> bool:
        target = self / name
        self.create()
        if target.exists() or not self._files.rename(source._path, target._path):
            return False
        if disposable:
            _disposable.add(target.path)
        return True

    def discard(self) -> bool:
        """Delete the folder if this process published it as disposable; return True if deleted."""
        if self.path not in _disposable:
            return False
        self.remove()
        _disposable.remove(self.path)
        return True

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller wrote in this run."""
        self._files.delete(self._path, True)

    def can_join_files(self) -> bool:
        """Return whether the file system supports file concatenation.

        HDFS concatenates by relinking blocks, while a mounted disk copies the data.
        """
        return self._plain_files().hasPathCapability(self._path, _CONCAT_CAPABILITY)

    def join_files(self, names: Sequence[str], target_name: str) -> None:
        """Concatenate files the caller just wrote here into a new file and delete the originals."""
        parts = [self / part for part in names]
        fs = self._plain_files()
        target = self / target_name
        path_class = self._java("org.apache.hadoop.fs.Path")
        paths = self.spark.sparkContext._gateway.new_array(path_class, len(parts))
        paths[:] = [part._path for part in parts]
        fs.create(target._path, False).close()
        fs.concat(target._path, paths)
        for part in parts:
            part.remove()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, metadata: dict[str, Any]) -> None:
        """Write settings or counters to a JSON metadata file alongside the folder's data."""
        stream = self._files.create((self / _METADATA_FILE)._path, False)
        try:
            stream.write(bytearray(json.dumps(metadata), "utf-8"))
        finally:
            stream.close()

    def read_note(self) -> dict[str, Any]:
        return json.loads(self.read_bytes(_METADATA_FILE))

    def note_once(
        self,
        name: str,
        metadata_factory: Callable[[], dict[str, Any]],
        disposable: bool = False,
    ) -> dict[str, Any]:
        """Return the metadata in the subfolder `name`, creating it on the first call."""
        if not (self / name).exists():
            with self.publishing(name, disposable) as staging_dir:
                staging_dir.write_note(metadata_factory())
        return (self / name).read_note()

    def _plain_files(self) -> Any:
        """Return the file system, bypassing the checksum layer for local files."""
        is_local = self._files.getUri().getScheme() == "file"
        return self._files.getRawFileSystem() if is_local else self._files

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)
