"""Counts and top-k rankings over sliding windows.

These operators work on panes: one row per slide and key, with the slide's end as `batch_ms` and a
count `n`. Spark's built-in sliding window copies each row into every window that contains it, or
300 times for a five-minute window with a one-second slide. These functions shuffle only a few rows
per pane instead.

Windows are [end - length, end) and are labelled by `window_end_ms`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tagtide.functions.time import ALL_TIME, SECOND, TimeRange, period_end, period_start
from tagtide.operators.ranking import top_k_by_count, top_k
from tagtide.session import broadcast_if_small, get_shuffle_partitions

# Number of windows aggregated together per key. Limits the rows a hot key puts in any one task.
_WINDOWS_PER_BLOCK = 1024
# More blocks per window length give tighter pruning bounds, at the cost of more intermediate rows.
_BLOCKS_PER_WINDOW = 5


@dataclass(frozen=True)
class SlidingWindow:
    """A window of `length` milliseconds that advances every `slide` milliseconds."""

    length: int = 30 * SECOND
    slide: int = SECOND

    def __post_init__(self) -> None:
        if self.slide <= 0 or self.length <= 0 or self.length % self.slide:
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    @property
    def panes(self) -> int:
        """Number of panes per window, which is also the number of windows containing each pane."""
        return self.length // self.slide

    @property
    def reach(self) -> int:
        """Milliseconds from the end of a pane to the end of the last window containing it."""
        return self.length - self.slide

    def ends(self, span: TimeRange) -> tuple[Column, Column]:
        """Return the first and last window end times in `span`."""
        first_end = span.after - span.after % self.slide + self.slide
        last_end = span.until - span.until % self.slide
        return lit(first_end).cast("bigint"), lit(last_end).cast("bigint")


def count_panes(
    df: DataFrame, time_ms: Column, keys: Sequence[str], slide: int
) -> DataFrame:
    """Count rows per slide and key."""
    batch_ms = period_end(time_ms, slide).alias("batch_ms")
    return df.groupBy(batch_ms, *keys).agg(count("*").alias("n"))


def explode_into_windows(
    panes: DataFrame, window: SlidingWindow, span: TimeRange = ALL_TIME
) -> DataFrame:
    """Copy each pane into every window containing it. Suitable for few keys or short windows."""
    first_end, last_end = _pane_window_bounds(window, span)
    window_ends = _explode_sequence(first_end, last_end, window.slide)
    return panes.filter(first_end <= last_end).withColumn("window_end_ms", window_ends)


def sliding_counts(
    panes: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    span: TimeRange = ALL_TIME,
) -> DataFrame:
    """Compute the count `n` of each key in every window where it occurs."""
    block_ms = window.slide * _WINDOWS_PER_BLOCK
    deltas = _repartition_deltas(
        _compute_count_deltas(_pieces(panes, window, span, block_ms), keys, window),
        keys,
    )
    return _explode_intervals(
        _compute_count_intervals(deltas, keys, window, span, block_ms).filter(
            col("n") > 0
        ),
        keys,
        window,
    )


def sliding_counts_with_zeros(
    panes: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    span: TimeRange = ALL_TIME,
) -> DataFrame:
    """Compute zero-filled counts per key, from its first window to the last window of any key."""
    max_batch_ms = panes.agg(F.max("batch_ms")).first()[0]
    if max_batch_ms is not None:
        span = TimeRange(span.after, min(span.until, max_batch_ms + window.reach))
    first_end, last_end = window.ends(span)
    block_ms = window.slide * _WINDOWS_PER_BLOCK
    zero_deltas = (
        panes.groupBy(*keys)
        .agg(greatest(F.min("batch_ms"), first_end).alias("first"))
        .filter(col("first") <= last_end)
        .withColumn(
            "block",
            _explode_sequence(period_start(col("first"), block_ms), last_end, block_ms),
        )
        .select(
            *keys,
            "block",
            greatest("first", "block").alias("at"),
            lit(0).alias("delta"),
        )
    )
    deltas = _compute_count_deltas(
        _pieces(panes, window, span, block_ms), keys, window
    ).unionByName(zero_deltas)
    return _explode_intervals(
        _compute_count_intervals(
            _repartition_deltas(deltas, keys), keys, window, span, block_ms
        ),
        keys,
        window,
    )


def sliding_top_k(
    panes: DataFrame,
    item_col: str,
    window: SlidingWindow,
    k: int,
    *,
    by: Sequence[str] = (),
    span: TimeRange = ALL_TIME,
) -> DataFrame:
    """Return the exact top `k` items by count for each window and group, with `n` and `rank`.

    Most long-tail items can be pruned early. Within a block of consecutive windows, the panes
    shared by all windows give a lower bound on an item's count, and the panes in any window give
    an upper bound. Only items whose upper bound reaches the k-th highest lower bound are counted
    per window. Windows with very few panes are counted directly, without pruning.
    `panes` is read more than once.
    """
    keys = [*by, item_col]
    if window.panes <= _BLOCKS_PER_WINDOW:
        grouped = explode_into_windows(panes, window, span).groupBy(
            "window_end_ms", *keys
        )
        return top_k_by_count(
            grouped.agg(F.sum("n").alias("n")), [*by, "window_end_ms"], item_col, k
        )

    block_ms = window.slide * (window.panes // _BLOCKS_PER_WINDOW)
    block_panes = _pieces(panes, window, span, block_ms)
    candidates = broadcast_if_small(_contenders(block_panes, by, item_col, k))
    deltas = _compute_count_deltas(
        block_panes.join(candidates, ["block", *keys], "left_semi"), keys, window
    )
    intervals = _compute_count_intervals(deltas, keys, window, span, block_ms).filter(
        col("n") > 0
    )
    return top_k_by_count(
        _explode_intervals(intervals, keys, window), [*by, "window_end_ms"], item_col, k
    )


def _contenders(
    block_panes: DataFrame, by: Sequence[str], item_col: str, k: int
) -> DataFrame:
    """Return the top-k candidates of each block after pruning by count bounds."""
    group_cols = [*by, "block"]
    guaranteed_count = when(col("covers"), col("n")).otherwise(0)
    # Both sides of the join get the same filters and use both sums, so they share one shuffle.
    for column in by:
        block_panes = block_panes.filter(col(column).isNotNull())
    bounds = block_panes.groupBy(*group_cols, item_col).agg(
        F.sum(guaranteed_count).alias("sure"),
        F.sum(col("n") - guaranteed_count).alias("unsure"),
    )
    top_lower_bounds = top_k(
        bounds.filter(col("sure") > 0), group_cols, [desc("sure"), "unsure"], k
    )
    thresholds = top_lower_bounds.filter(col("rank") == k).select(
        *group_cols, col("sure").alias("bar")
    )
    meets_threshold = col("sure") + col("unsure") >= coalesce("bar", lit(0))
    return (
        bounds.join(thresholds, group_cols, "left")
        .filter(meets_threshold)
        .select(*group_cols, item_col)
    )


def _explode_sequence(start: Column, stop: Column, step: int) -> Column:
    return explode(sequence(start, stop, lit(step).cast("bigint")))


def _pane_window_bounds(
    window: SlidingWindow, span: TimeRange
) -> tuple[Column, Column]:
    """Return the end times of the first and last windows in `span` containing a row's pane."""
    first_end, last_end = window.ends(span)
    return greatest("batch_ms", first_end), least(
        col("batch_ms") + window.reach, last_end
    )


def _block_window_bounds(
    window: SlidingWindow, span: TimeRange, block_ms: int
) -> tuple[Column, Column]:
    """Return the first and last window end times of a row's block, clipped to `span`."""
    first_end, last_end = window.ends(span)
    block_last = col("block") + (block_ms - window.slide)
    return greatest("block", first_end), least(block_last, last_end)


def _pieces(
    panes: DataFrame, window: SlidingWindow, span: TimeRange, block_ms: int
) -> DataFrame:
    """Explode each pane into one row per block it contributes to, for windows `first` to `last`."""
    pane_first, pane_last = _pane_window_bounds(window, span)
    block_first, block_last = _block_window_bounds(window, span, block_ms)
    return (
        panes.filter(pane_first <= pane_last)
        .withColumn(
            "block",
            _explode_sequence(period_start(pane_first, block_ms), pane_last, block_ms),
        )
        .withColumns(
            {
                "first": greatest(pane_first, block_first),
                "last": pane_last,
                "covers": (pane_first <= block_first) & (pane_last >= block_last),
            }
        )
    )


def _compute_count_deltas(
    block_panes: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Emit a delta of `+n` when a pane enters the window and `-n` when it leaves."""
    entry_delta = struct(col("first").alias("at"), col("n").alias("delta"))
    exit_delta = struct(
        (col("last") + window.slide).alias("at"), (-col("n")).alias("delta")
    )
    return block_panes.select(*keys, "block", inline(array(entry_delta, exit_delta)))


def _repartition_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key and block with an explicit partition count.

    A few deltas can expand into many windows, so their size must not determine the task count.
    """
    return deltas.repartition(
        get_shuffle_partitions(deltas.sparkSession), *keys, "block"
    )


def _compute_count_intervals(
    deltas: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    span: TimeRange,
    block_ms: int,
) -> DataFrame:
    """Compute the window intervals, from `at` to `last`, in which a key's count `n` is constant."""
    _, block_last = _block_window_bounds(window, span, block_ms)
    running_window = Window.partitionBy(*keys, "block").orderBy("at")
    return (
        deltas.filter(col("at") <= block_last)
        .select(
            *keys,
            "at",
            coalesce(lead("at").over(running_window) - window.slide, block_last).alias(
                "last"
            ),
            F.sum("delta").over(running_window).alias("n"),
        )
        .filter(col("at") <= col("last"))
    )


def _explode_intervals(
    intervals: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    window_ends = _explode_sequence(col("at"), col("last"), window.slide)
    return intervals.select(window_ends.alias("window_end_ms"), *keys, "n")
