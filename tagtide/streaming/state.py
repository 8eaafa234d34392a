"""Job state (rows and counters) persisted between micro-batches."""

from collections import deque
from typing import Any

from pyspark.sql import DataFrame

from tagtide.schemas import conform_to_schema
from tagtide.sinks.folders import Folder
from tagtide.sinks.tables import MICRO_BATCH_PREFIX, AppendTable


class VersionedState:
    """Stores one version per micro-batch, so a replayed micro-batch starts from the same state.

    Each version is either a full snapshot or a delta that appends to the previous version.
    Obsolete versions are deleted only if this instance wrote them.
    """

    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self._versions = AppendTable(folder, schema)
        self._written: deque[int] = deque()

    def __contains__(self, batch_id: int) -> bool:
        return batch_id in self._versions

    def last_delivery(self) -> int:
        """Return the micro-batch ID of the latest version, or -1 if there is none."""
        return self._versions.next_delivery() - 1

    def rows(self, batch_id: int) -> DataFrame:
        return self._versions.read(
            range(self._note(batch_id)["rows_since"], batch_id + 1)
        )

    def counters(self, batch_id: int) -> dict[str, Any]:
        return self._note(batch_id)["counters"]

    def replace(
        self, batch_id: int, df: DataFrame | None, counters: dict[str, Any]
    ) -> None:
        self._save(batch_id, df, {"rows_since": batch_id, "counters": counters})

    def add(self, batch_id: int, df: DataFrame, counters: dict[str, Any]) -> None:
        """Write only the new rows, as a delta on top of the previous version."""
        self._save(batch_id, df, {**self._note(batch_id - 1), "counters": counters})

    def _note(self, batch_id: int) -> dict[str, Any]:
        if batch_id < 0:
            return {"rows_since": 0, "counters": {}}
        return (self.folder / f"{MICRO_BATCH_PREFIX}{batch_id}").read_note()

    def _save(
        self, batch_id: int, df: DataFrame | None, metadata: dict[str, Any]
    ) -> None:
        with self.folder.publishing(f"{MICRO_BATCH_PREFIX}{batch_id}") as staging_dir:
            if df is not None:
                conform_to_schema(df, self._versions.schema).write.parquet(
                    staging_dir.path
                )
            staging_dir.write_note(metadata)
        self._written.append(batch_id)
        # A restart needs only the latest version, but the previous one may still have readers.
        min_retained_id = self._note(batch_id - 1)["rows_since"]
        while self._written[0] < min_retained_id:
            (self.folder / f"{MICRO_BATCH_PREFIX}{self._written.popleft()}").remove()
