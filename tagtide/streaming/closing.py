"""Jobs that emit the result for each time bucket once, when the watermark passes its end.

A bucket is a fixed time interval, one second by default, identified by its end time `batch_ms`.
One Spark micro-batch can contain many buckets, and one bucket can span several micro-batches. Each
micro-batch therefore writes output for the buckets it completes and keeps the rest in state, so
the output does not depend on micro-batch boundaries. Outputs are numbered by step: either a
micro-batch, or a flush while the stream is idle or at the end of the input.

Spark's built-in watermarks do the same for simple aggregations, but they do not support ranking or
running totals across windows, and they never emit the final windows of a finite stream.
"""

import logging
import time
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from functools import cached_property
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tagtide.functions.time import (
    MIN_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS,
    SECOND,
    TimeRange,
    received_ms,
)
from tagtide.session import ObservedMetrics, cached
from tagtide.sinks.tables import AppendTable
from tagtide.sources.files import FileSource
from tagtide.streaming.backlog import Backlog
from tagtide.streaming.job import JobInput, StreamJob
from tagtide.streaming.state import VersionedState

log = logging.getLogger(__name__)

Totals = dict[str, int]


class _Progress(NamedTuple):
    totals: Totals
    taken: int = -1
    clock_ms: int = MIN_TIMESTAMP_MS
    closed_until: int = MIN_TIMESTAMP_MS


@dataclass(kw_only=True)
class WatermarkJob(StreamJob):
    """Closes a time bucket once a row arrives that is at least `delay_ms` past its end.

    Pending files may be read in any order and split arbitrarily across micro-batches. With a file
    source, the job finds the earliest arrival time in the pending files and closes the buckets
    before it, so it can emit output while processing a backlog. With only a streaming DataFrame,
    it closes no buckets until it has caught up.

    Late rows, whose bucket is already closed, trigger a warning and are saved to the `stragglers`
    table. They still count towards any output not yet written, but existing output is never
    updated. If `delay_ms` is None, buckets close only when the job finishes.

    The stream clock is capped at wall-clock time. Otherwise a single row from a producer with a
    skewed clock would close every bucket up to its timestamp and make subsequent rows late.

    An idle stream closes no buckets unless `idle_ms` is set. Once a live job has waited that long
    for a micro-batch, its clock advances with wall-clock time until all buffered rows are emitted.
    """

    delay_ms: int | None = 0
    idle_ms: int | None = None
    backlog: Backlog | None = field(default=None, init=False, repr=False)
    _caught_up: bool = field(default=False, init=False, repr=False)
    _replaying: bool = field(default=False, init=False, repr=False)
    # When the current idle period started, and when to next check for buckets to close.
    _silent_since_ms: int | None = field(default=None, init=False, repr=False)
    _next_look_ms: int = field(default=MAX_TIMESTAMP_MS, init=False, repr=False)

    # Whether caching a summarised micro-batch is cheaper than recomputing it.
    caches: ClassVar[bool] = True

    @property
    def width(self) -> int:
        """The bucket duration in milliseconds."""
        raise NotImplementedError

    @property
    def held_schema(self) -> str:
        """The output schema of `summarise`, which must include `batch_ms`."""
        raise NotImplementedError

    def clock(self) -> Column:
        """Return a micro-batch aggregate giving a timestamp the stream is known to have reached.

        It is observed on the input to `summarise`, so rows dropped there still advance the clock.
        """
        return F.max(received_ms())

    def summarise(self, df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data `emit` needs. Apply filters here, not in `select`."""
        raise NotImplementedError

    def emit(
        self, df: DataFrame, closed_range: TimeRange, totals: Totals, step_id: int
    ) -> Totals:
        """Write the output for the newly closed buckets and return the updated running totals."""
        raise NotImplementedError

    def retain(self, df: DataFrame, watermark_ms: int) -> DataFrame:
        """Return the rows to keep in state for future output."""
        return df.filter(col("batch_ms") > watermark_ms)

    def last_needed(self, retained_df: DataFrame, totals: Totals) -> int:
        """Return an upper bound on emitted `batch_ms`. Later rows need not be kept in state."""
        return MAX_TIMESTAMP_MS

    @cached_property
    def state(self) -> VersionedState:
        return VersionedState(self.folder / "_state", self.held_schema)

    @property
    def stragglers(self) -> AppendTable:
        return self.table("stragglers", self.held_schema)

    def totals(self) -> Totals:
        return self._progress().totals

    def run(
        self,
        *inputs: JobInput,
        every_ms: int | None = None,
        stop_when: Callable[[], bool] | None = None,
    ) -> Self:
        """Process all available input, then continue streaming if `every_ms` is set."""
        (source,) = inputs
        self.backlog = (
            Backlog(source, self.checkpoint) if isinstance(source, FileSource) else None
        )
        self._caught_up = False
        self._check_settings()
        self._complete_closing()
        if self._follow(inputs, None, stop_when) and not self._replaying:
            self._caught_up = True
            self._close(self._horizon(self._progress().clock_ms))
            if every_ms is not None:
                self._follow(inputs, every_ms, stop_when)
        return self

    def replay(self, *inputs: JobInput) -> Self:
        self._replaying = True
        try:
            return super().replay(*inputs)
        finally:
            self._replaying = False

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        progress = self._progress()
        if batch_id <= progress.taken:
            return
        if progress.closed_until == MAX_TIMESTAMP_MS:
            raise RuntimeError(
                f"the job in {self.path} was finished and takes no more input"
            )
        if self.backlog is not None and self._may_be_behind():
            self.backlog.refresh()
        progress = progress._replace(taken=batch_id)
        if self._replaying and self.backlog is not None and not self.backlog.waiting:
            # The final micro-batch of a replay closes all remaining buckets.
            with self._summarised(batch_df) as incoming_df:
                if progress.closed_until > MIN_TIMESTAMP_MS:
                    self._set_aside_stragglers(incoming_df, progress.closed_until)
                self._step(incoming_df, progress, MAX_TIMESTAMP_MS)
            return
        metrics = ObservedMetrics(
            batch_df, newest=coalesce(self.clock(), lit(MIN_TIMESTAMP_MS))
        )
        with self._summarised(metrics.rows) as incoming_df:
            self._set_aside_stragglers(incoming_df, progress.closed_until)
            clock_ms = max(
                progress.clock_ms,
                min(metrics.values()["newest"], time.time_ns() // 10**6),
            )
            self._step(
                incoming_df,
                progress._replace(clock_ms=clock_ms),
                self._horizon(clock_ms),
            )

    def after_delivery(self, batch_id: int) -> None:
        """Reset the idle timer. Output is displayed by the step that writes it."""
        self._silent_since_ms = None

    def between_deliveries(self) -> None:
        if self.idle_ms is None or not self._caught_up:
            return
        now_ms = time.monotonic_ns() // 10**6
        if self._silent_since_ms is None:
            self._silent_since_ms, self._next_look_ms = now_ms, now_ms + self.idle_ms
        if now_ms < self._next_look_ms:
            return
        overdue_ms = now_ms - self._silent_since_ms - self.idle_ms
        self._close(self._horizon(self._progress().clock_ms + overdue_ms))
        has_state = not self.state.rows(self.state.last_delivery()).isEmpty()
        self._next_look_ms = (
            now_ms + min(self.width, SECOND) if has_state else MAX_TIMESTAMP_MS
        )
        if self.is_done():
            self.stop()

    def finish(self) -> None:
        """Close the batches that are still open. After this the job takes no more input."""
        self._complete_closing()
        self._close(MAX_TIMESTAMP_MS)

    def _progress(self) -> _Progress:
        return _Progress(
            **{"totals": {}, **self.state.counters(self.state.last_delivery())}
        )

    def _summarised(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        return (cached if self.caches else nullcontext)(self.summarise(df))

    def _may_be_behind(self) -> bool:
        is_bounded = self.backlog.source.intake.is_bounded
        return is_bounded or not self._caught_up or bool(self.backlog.waiting)

    def _horizon(self, clock_ms: int) -> int:
        """Return the end of the latest bucket that can close, given the delay and pending files."""
        if self.backlog is not None:
            earliest_ms = self.backlog.earliest_ms(received_ms())
        else:
            earliest_ms = MAX_TIMESTAMP_MS if self._caught_up else MIN_TIMESTAMP_MS
        if self.delay_ms is None:
            return MIN_TIMESTAMP_MS
        return min(clock_ms - self.delay_ms, earliest_ms) // self.width * self.width

    def _set_aside_stragglers(self, incoming_df: DataFrame, watermark_ms: int) -> None:
        is_late = col("batch_ms") <= watermark_ms
        if n_late := incoming_df.agg(count_if(is_late)).first()[0]:
            log.warning("%s: %d rows came after their batch closed", self.path, n_late)
            self.stragglers.append(
                incoming_df.filter(is_late), self.state.last_delivery() + 1
            )

    def _close(self, watermark_ms: int) -> None:
        progress = self._progress()
        if progress.taken >= 0 and watermark_ms > progress.closed_until:
            self._step(None, progress, watermark_ms)

    def _complete_closing(self) -> None:
        """Retry an interrupted step that had no micro-batch. Spark retries the other steps."""
        plan_path = self.folder / f"_closings/{self.state.last_delivery() + 1}"
        if (
            plan_path.exists()
            and (plan := plan_path.read_note())["taken"] == self._progress().taken
        ):
            self._close(plan["until"])

    def _step(
        self, incoming_df: DataFrame | None, progress: _Progress, watermark_ms: int
    ) -> None:
        step_id = self.state.last_delivery() + 1
        plans_dir = self.folder / "_closings"
        # Persist the plan first so that a retry after a failure closes the same buckets.
        plan = {
            "taken": progress.taken,
            "until": max(watermark_ms, progress.closed_until),
        }
        plan = plans_dir.note_once(str(step_id), plan.copy, disposable=True)
        if plan["taken"] != progress.taken:
            raise RuntimeError(
                f"a delivery to {self.path} was cut short; run the job again first"
            )
        self._advance(step_id, incoming_df, progress, plan["until"])
        (plans_dir / str(step_id)).discard()

    def _advance(
        self,
        step_id: int,
        incoming_df: DataFrame | None,
        progress: _Progress,
        watermark_ms: int,
    ) -> None:
        buffered_df = incoming_df
        prev_watermark_ms = progress.closed_until
        if step_id:
            state_df = self.state.rows(step_id - 1)
            buffered_df = (
                state_df if incoming_df is None else incoming_df.unionByName(state_df)
            )
        if watermark_ms == prev_watermark_ms:
            is_needed = col("batch_ms") <= self.last_needed(
                buffered_df, progress.totals
            )
            self.state.add(step_id, incoming_df.filter(is_needed), progress._asdict())
            return
        totals = self.emit(
            buffered_df,
            TimeRange(prev_watermark_ms, watermark_ms),
            progress.totals,
            step_id,
        )
        retained_df = None
        if watermark_ms < MAX_TIMESTAMP_MS:
            retained_df = self.retain(buffered_df, watermark_ms)
            retained_df = retained_df.filter(
                col("batch_ms") <= self.last_needed(retained_df, totals)
            )
        progress = progress._replace(totals=totals, closed_until=watermark_ms)
        self.state.replace(step_id, retained_df, progress._asdict())
        super().after_delivery(step_id)
