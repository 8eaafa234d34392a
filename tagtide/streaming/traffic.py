"""Access log monitoring jobs. Servers can ship logs at any time, so late data is never dropped."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_millis,
    unix_millis,
)

from tagtide.functions.time import MINUTE, period_end
from tagtide.operators.decoding import parse_log_requests
from tagtide.operators.sessions import merge_intervals, sessionize
from tagtide.operators.sliding import SlidingWindow, sliding_top_k
from tagtide.sinks import console
from tagtide.streaming.job import UpsertJob


@dataclass(kw_only=True)
class TopPathsJob(UpsertJob):
    """Counts requests per path to rank the most requested paths in each window."""

    window: SlidingWindow = SlidingWindow(5 * MINUTE, MINUTE)

    schema: ClassVar[str] = "batch_ms bigint, path string, n bigint"

    def select(self, lines: DataFrame) -> DataFrame:
        batch_ms = period_end(col("time_ms"), self.window.slide).alias("batch_ms")
        requests = parse_log_requests(lines).filter(col("path").isNotNull())
        return requests.select(batch_ms, "path", lit(1).alias("n"))

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("batch_ms", "path").agg(F.sum("n").alias("n"))

    def lists(self, top_k: int = 10) -> DataFrame:
        return sliding_top_k(self.stored.read(), "path", self.window, top_k)


@dataclass(kw_only=True)
class ErrorAlarmJob(UpsertJob):
    """Raises an alarm for windows whose server error (5xx) rate exceeds `share`.

    Spark keeps two counters per window in state, so each micro-batch outputs running totals for
    the windows it updated and alarms can be shown immediately.
    """

    window: SlidingWindow = SlidingWindow(5 * MINUTE, MINUTE)
    share: float = 0.25
    minimum: int = 2

    output_mode: ClassVar[str] = "update"
    schema: ClassVar[str] = "window_end_ms bigint, n_requests bigint, n_errors bigint"

    def select(self, lines: DataFrame) -> DataFrame:
        length, slide = (
            f"{ms} milliseconds" for ms in (self.window.length, self.window.slide)
        )
        return (
            parse_log_requests(lines)
            .groupBy(F.window(timestamp_millis("time_ms"), length, slide))
            .agg(
                count("*").alias("n_requests"),
                count_if(col("status").startswith("5")).alias("n_errors"),
            )
            .select(
                unix_millis("window.end").alias("window_end_ms"),
                "n_requests",
                "n_errors",
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Keep each window's latest totals by taking the maximum, as the counters never decrease."""
        return df.groupBy("window_end_ms").agg(
            F.max("n_requests").alias("n_requests"), F.max("n_errors").alias("n_errors")
        )

    def windows(self) -> DataFrame:
        return self._with_alarm(self.stored.read())

    def display(self, batch_id: int) -> None:
        alarms = self._with_alarm(self.stored.changed_by(batch_id)).filter("alarm")
        template = "ALARM: {n_errors} of {n_requests} failed in the window up to {window_end_ms} ms"
        console.show(alarms, ["window_end_ms"], template)

    def _with_alarm(self, windows: DataFrame) -> DataFrame:
        n_errors = col("n_errors")
        is_alarm = (n_errors >= self.minimum) & (
            n_errors > col("n_requests") * self.share
        )
        return windows.withColumn("alarm", is_alarm)


@dataclass(kw_only=True)
class VisitsJob(UpsertJob):
    """Sessionizes requests by IP address, splitting on inactivity gaps longer than `gap_ms`."""

    gap_ms: int = 30 * MINUTE

    schema: ClassVar[str] = (
        "ip string, first_ms bigint, last_ms bigint, n_requests bigint, n_errors bigint"
    )
    totals: ClassVar[tuple[str, ...]] = ("n_requests", "n_errors")

    def select(self, lines: DataFrame) -> DataFrame:
        requests = parse_log_requests(lines).filter(col("ip").isNotNull())
        return requests.select(
            "ip",
            col("time_ms").alias("first_ms"),
            col("time_ms").alias("last_ms"),
            lit(1).alias("n_requests"),
            (col("status") >= "400").cast("int").alias("n_errors"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return merge_intervals(df, "ip", self.gap_ms, self.totals)

    def visits(self) -> DataFrame:
        aggs = (F.sum(name).alias(name) for name in self.totals)
        return sessionize(self.stored.read(), "ip", self.gap_ms, *aggs)
