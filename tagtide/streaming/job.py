"""Base classes for streaming jobs: job directory, checkpointing, triggers and graceful shutdown."""

import threading
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.functions.time import SECOND
from tagtide.session import cached
from tagtide.sinks import console
from tagtide.sinks.folders import Folder
from tagtide.sinks.tables import AppendTable, UpsertTable
from tagtide.sources.files import FileSource
from tagtide.streaming.backlog import Backlog

JobInput = DataFrame | FileSource

_POLL_SECONDS = 0.02
# Changing any of these settings would invalidate a job's saved state.
_IMMUTABLE_SETTINGS = (
    "width",
    "window",
    "lang",
    "gap_ms",
    "half_life_ms",
    "counters",
    "topic",
)


@dataclass
class StreamJob:
    """A streaming job that resumes from its checkpoint after a shutdown or node failure.

    Subclasses define the query in `select`, where filters and projections can still be pushed down
    to the source, and write each micro-batch in `deliver`, which must be idempotent.
    """

    spark: SparkSession
    path: str
    _stopping: threading.Event = field(
        default_factory=threading.Event, init=False, repr=False
    )

    output_mode: ClassVar[str] = "append"
    usual_interval_ms: ClassVar[int] = SECOND

    def select(self, *streams: DataFrame) -> DataFrame:
        raise NotImplementedError

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def display(self, batch_id: int) -> None:
        """Print a micro-batch's output to the console."""

    def after_delivery(self, batch_id: int) -> None:
        if console.is_enabled():
            self.display(batch_id)

    def between_deliveries(self) -> None:
        """Hook called many times per second while the job waits for input."""

    def finish(self) -> None:
        """Flush any buffered output that was waiting for more input."""

    def is_done(self) -> bool:
        """Return whether the job has met its own completion condition."""
        return False

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def checkpoint(self) -> Folder:
        return self.folder / "_checkpoint"

    @cached_property
    def identity(self) -> str:
        """A job ID stable across restarts. A new directory resets batch IDs, so gets a new one."""
        return self.folder.note_once("_identity", lambda: {"id": uuid.uuid4().hex})[
            "id"
        ]

    def table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.folder / name, schema)

    def run(
        self,
        *inputs: JobInput,
        every_ms: int | None = None,
        stop_when: Callable[[], bool] | None = None,
    ) -> Self:
        """Trigger a micro-batch every `every_ms`, or process all available input if it is None.

        The job also stops when `is_done` or `stop_when` returns true after a micro-batch, or when
        `stop` is called.
        """
        self._follow(inputs, every_ms, stop_when)
        return self

    def _follow(
        self,
        inputs: Sequence[JobInput],
        every_ms: int | None,
        stop_when: Callable[[], bool] | None,
    ) -> bool:
        """Run a streaming query and return whether it processed all input without being stopped."""
        self._check_settings()
        if self.is_done():
            return False
        batch_lock = threading.Lock()
        query: StreamingQuery | None = None

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with batch_lock:
                self._take(batch_df, batch_id)
                if self.is_done() or (stop_when is not None and stop_when()):
                    self.stop()
            # During shutdown, block until the query stops so that no new micro-batch can start.
            while self._stopping.is_set() and (query is None or query.isActive):
                time.sleep(_POLL_SECONDS)

        streams = [
            source.stream() if isinstance(source, FileSource) else source
            for source in inputs
        ]
        query = self._schedule(
            self.sink(self.select(*streams), process_batch), every_ms
        ).start()
        try:
            while query.isActive and not self._stopping.wait(_POLL_SECONDS):
                with batch_lock:
                    self.between_deliveries()
            with batch_lock:
                error = query.exception()
                was_stopped = self._stopping.is_set()
        finally:
            query.stop()
            self._stopping.clear()
        if error is not None:
            raise error
        if not was_stopped:
            self._move_loaded_files(inputs)
        return not was_stopped

    def _move_loaded_files(self, inputs: Sequence[JobInput]) -> None:
        """Archive the last micro-batch's files, as Spark only does so when the next one starts."""
        for source in inputs:
            if isinstance(source, FileSource) and source.intake.move_to is not None:
                backlog = Backlog(source, self.checkpoint)
                backlog.refresh()
                source.move_away(backlog.delivered)

    def stop(self) -> None:
        """Signal `run` to return once the current micro-batch is written. Thread-safe."""
        self._stopping.set()

    def replay(self, *inputs: JobInput) -> Self:
        """Process bounded input, such as a recorded stream, then finish the job."""
        self.run(*inputs)
        self.finish()
        return self

    def sink(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        return df.writeStream.outputMode(self.output_mode).foreachBatch(handler)

    def _check_settings(self) -> None:
        immutable = {
            name: repr(getattr(self, name))
            for name in _IMMUTABLE_SETTINGS
            if hasattr(self, name)
        }
        settings = {"job": type(self).__name__, **immutable}
        saved_settings = self.folder.note_once("_settings", lambda: settings)
        if saved_settings != settings:
            raise ValueError(
                f"{self.path} was started with {saved_settings}; use a new folder"
            )

    def _schedule(
        self, writer: DataStreamWriter, every_ms: int | None
    ) -> DataStreamWriter:
        writer = writer.option("checkpointLocation", self.checkpoint.path)
        if every_ms is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{every_ms} milliseconds")

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.output_mode == "append":
            self.deliver(batch_df, batch_id)
        else:
            # Evaluating the batch updates Spark's state store, so do it once, even on a retry.
            with cached(batch_df):
                batch_df.count()
                self.deliver(batch_df, batch_id)
        self.after_delivery(batch_id)


class UpsertJob(StreamJob):
    """Maintains one current row per key. Rows may arrive in any order and arbitrarily late."""

    schema: ClassVar[str]

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge rows matching `schema` into one row per key."""
        raise NotImplementedError

    @cached_property
    def stored(self) -> UpsertTable:
        return UpsertTable(self.folder / "table", self.schema, self.merge)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stored.upsert(batch_df, batch_id)
