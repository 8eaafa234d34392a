"""Track the source files that a job has not ingested yet."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tagtide.functions.time import MAX_TIMESTAMP_MS
from tagtide.sinks.folders import Folder
from tagtide.sources.files import FileSource, file_uri

_LOG_VERSION = b"v1"


class Backlog:
    """Tracks files in the landing folder that the job's checkpoint does not list as ingested.

    Like Spark's file source, it holds one entry per file. None of this state is needed to restart.
    """

    def __init__(self, source: FileSource, checkpoint: Folder) -> None:
        self.source = source
        self.waiting: set[str] = set()
        self.delivered: set[str] = set()
        self._logs = checkpoint / "sources"
        self._read_until: dict[int, int] = {}
        self._first_ms: dict[str, int] = {}

    def refresh(self) -> None:
        """Remove ingested files from the backlog, and list the folder again if none remain."""
        for source_id in self._logs.numbered(""):
            self.delivered |= self._newly_delivered(source_id)
        self.waiting -= self.delivered
        if not self.waiting:
            current_files = self.source.files()
            self.delivered &= current_files
            self.waiting = current_files - self.delivered

    def earliest_ms(self, time_ms: Column) -> int:
        """Return the minimum `time_ms` across pending files.

        Each file's timestamps are scanned once, without reading its text columns.
        """
        min_ms_by_file = {
            uri: ms for uri, ms in self._first_ms.items() if uri in self.waiting
        }
        if new_files := self.waiting - set(min_ms_by_file):
            by_file = self.source.read(new_files).groupBy("_metadata.file_path")
            min_times = by_file.agg(
                coalesce(F.min(time_ms), lit(MAX_TIMESTAMP_MS))
            ).collect()
            min_ms_by_file |= dict.fromkeys(new_files, MAX_TIMESTAMP_MS) | {
                file_uri(uri): ms for uri, ms in min_times
            }
        self._first_ms = min_ms_by_file
        return min(min_ms_by_file.values(), default=MAX_TIMESTAMP_MS)

    def reaching_before(self, cutoff_ms: int) -> DataFrame | None:
        """Read the pending files, if any, where `earliest_ms` found a time before `cutoff_ms`."""
        files = [uri for uri, min_ms in self._first_ms.items() if min_ms < cutoff_ms]
        return self.source.read(files) if files else None

    def _newly_delivered(self, source_id: int) -> set[str]:
        """Return the files listed in the unread entries of a source's metadata log.

        A `.compact` entry includes all earlier entries.
        """
        log_dir = self._logs / str(source_id)
        files = set()
        entries = sorted(
            (int(name.partition(".")[0]), name) for name in log_dir.names(r"\d")
        )
        for entry_id, name in reversed(entries):
            if entry_id <= self._read_until.get(source_id, -1):
                break
            version, *lines = log_dir.read_bytes(name).splitlines()
            if version != _LOG_VERSION:
                raise RuntimeError(
                    f"{log_dir.path}/{name} has the unknown format {version!r}"
                )
            records = map(json.loads, lines)
            files.update(
                file_uri(record["path"]) for record in records if "path" in record
            )
            if name.endswith(".compact"):
                break
        self._read_until[source_id] = entries[-1][0] if entries else -1
        return files
