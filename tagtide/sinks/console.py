"""Console output for running jobs. It goes to a logger and has no cost when that is disabled."""

import logging
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row

log = logging.getLogger("tagtide.console")

MAX_CONSOLE_ROWS = 20
PAGE_ROWS = 5000


def is_enabled() -> bool:
    return log.isEnabledFor(logging.INFO)


def show(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    line: str,
    *,
    heading: str = "",
    limit: int | None = None,
) -> None:
    """Log each row using the `line` template, preceded by the formatted `heading` when it changes.

    Without a `limit`, all rows are logged and are fetched one page at a time.
    """
    if not is_enabled():
        return
    last_heading = ""
    for row in (
        _iter_sorted_rows(rows, order_by)
        if limit is None
        else rows.orderBy(*order_by).take(limit)
    ):
        fields = row.asDict()
        if heading.format(**fields) != last_heading:
            last_heading = heading.format(**fields)
            log.info(last_heading)
        log.info(line.format(**fields))


def _iter_sorted_rows(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> Iterator[Row]:
    """Sort rows on the executors and fetch them to the driver one partition at a time."""
    num_partitions = rows.count() // PAGE_ROWS + 1
    return (
        rows.repartitionByRange(num_partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .toLocalIterator()
    )


def print_messages(messages: DataFrame, delivery: int) -> None:
    """Print each message to the stdout of the executor that processes it."""

    def print_partition(rows: Iterable[Row]) -> None:
        for row in rows:
            print(f"[{delivery}] {row.message_value}", flush=True)

    messages.select("message_value").foreachPartition(print_partition)
