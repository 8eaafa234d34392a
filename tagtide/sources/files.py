"""File-based streaming sources."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from tagtide.sinks.folders import Folder

# Spark ignores files that are older than this on arrival. Its default is one week.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class IngestOptions:
    """Options for ingesting files from a landing folder.

    A micro-batch is limited to `max_files` files or `max_bytes` bytes, but always includes at least
    one whole file. With `move_to`, files are archived to that folder, under their full path, once
    their micro-batch is committed. This keeps the cost of listing the landing folder constant over
    time. When archiving, only one job may read the folder, and file names must not be reused.
    """

    max_files: int | None = None
    max_bytes: int | None = None
    move_to: str | None = None

    def __post_init__(self) -> None:
        if self.max_files is not None and self.max_bytes is not None:
            raise ValueError("bound a delivery either in files or in bytes")

    @property
    def is_bounded(self) -> bool:
        return self.max_files is not None or self.max_bytes is not None

    def options(self) -> dict[str, int | str]:
        options = {
            "maxFilesPerTrigger": self.max_files,
            "maxBytesPerTrigger": self.max_bytes,
            "maxFileAge": _MAX_FILE_AGE,
            "cleanSource": "off" if self.move_to is None else "archive",
            "sourceArchiveDir": self.move_to,
        }
        return {name: value for name, value in options.items() if value is not None}


@dataclass(frozen=True)
class FileSource:
    """A source for a single file or a landing folder, with an optional `decode` transform.

    Jobs accept a source instead of its stream so that they can inspect pending files.
    """

    spark: SparkSession
    path: str
    file_format: str
    schema: str
    intake: IngestOptions = IngestOptions()
    decode: Callable[[DataFrame], DataFrame] | None = None

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all files, oldest file first."""
        reader = self.spark.readStream.format(self.file_format).schema(self.schema)
        path = self.path
        if Folder(self.spark, path).is_file():
            # Spark's file source requires a folder or a glob, so use a glob matching only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return self._decoded(
            reader.load(path, recursiveFileLookup=True, **self.intake.options())
        )

    def files(self) -> set[str]:
        """Return the URIs of the files currently under the source path."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return set(map(file_uri, files_df.inputFiles()))

    def read(self, file_uris: Iterable[str]) -> DataFrame:
        """Read the given source files as a static DataFrame."""
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
            for uri in sorted(file_uris)
        ]
        return self._decoded(self.spark.read.load(paths, self.file_format, self.schema))

    def move_away(self, file_uris: Iterable[str]) -> None:
        """Archive ingested files to `intake.move_to`, skipping any whose destination exists."""
        for uri in file_uris:
            parent_dir, _, file_name = unquote(urlparse(uri).path).rpartition("/")
            target = Folder(self.spark, self.intake.move_to.rstrip("/") + parent_dir)
            target.try_adopt(Folder(self.spark, unquote(uri)), file_name)

    def _decoded(self, df: DataFrame) -> DataFrame:
        return df if self.decode is None else self.decode(df)


def file_uri(name: str) -> str:
    """Normalize a file URI, since Spark reports both `file:/a` and `file:///a`."""
    return re.sub(r"^(\w+):///", r"\1:/", name)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a single file or the files in a landing folder, oldest first."""
    return FileSource(
        spark, path, file_format, schema, IngestOptions(max_files_per_trigger)
    ).stream()
