"""Helpers for building small test inputs and comparing results against reference SQL."""

import itertools
import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tagtide.sources.files import FileSource, IngestOptions
from tagtide.sources.recordings import TABLE_SCHEMAS

TIMESTAMP_TYPE = pa.timestamp("ms", "UTC")
ARROW_SCHEMAS = {
    "tweets": pa.schema(
        {
            "id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "created_at": TIMESTAMP_TYPE,
            "hashtag_entities": pa.list_(pa.struct({"text": pa.string()})),
            "received_at": TIMESTAMP_TYPE,
        }
    ),
    "topic_records": pa.schema(
        {
            "record_key": pa.binary(),
            "record_value": pa.binary(),
            "topic": pa.string(),
            "partition_no": pa.int32(),
            "record_offset": pa.int64(),
            "record_time": TIMESTAMP_TYPE,
        }
    ),
    "keyed_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "message_key": pa.string(),
            "message_value": pa.string(),
        }
    ),
    **dict.fromkeys(
        ("feed_lines", "tweet_csv_lines", "access_log_lines", "book_lines"),
        pa.schema(
            {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
        ),
    ),
}
ARROW_SCHEMAS["tweet_deliveries"] = ARROW_SCHEMAS["tweets"].append(
    pa.field("delivery_no", pa.int32())
)

_id_counter = itertools.count(1)


def make_tweet(
    ms: int, text: str | None = "x", tags: Iterable | None = (), **overrides
) -> dict:
    """Build an English tweet with a unique ID, created and received at `ms`."""
    return {
        "id": next(_id_counter),
        "text": text,
        "lang": "en",
        "created_at": ms,
        "hashtag_entities": None if tags is None else [{"text": tag} for tag in tags],
        "received_at": ms,
        **overrides,
    }


def record(
    value: dict | str | bytes | None, ms: int = 0, key: bytes | None = None, **overrides
) -> dict:
    """Build a tweet topic record with a unique offset. Dict values are serialized as JSON."""
    if isinstance(value, dict):
        value = json.dumps(value)
    return {
        "record_key": key,
        "record_value": value.encode() if isinstance(value, str) else value,
        "topic": "twitter",
        "partition_no": 0,
        "record_offset": next(_id_counter),
        "record_time": ms,
        **overrides,
    }


def lines(*texts: str, file_name: str = "a.txt") -> list[dict]:
    return [
        {"line_id": next(_id_counter), "file_name": file_name, "line": text}
        for text in texts
    ]


def to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table])


def to_dataframe(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def make_dataframe(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, with nulls first."""

    def sort_key(value):
        return (
            value is not None,
            [sort_key(v) for v in value] if isinstance(value, list) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


class LandingZone:
    """A landing directory that feeds a streaming source one Parquet file at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "tweets"
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.table = table
        self._file_numbers = itertools.count()
        folder.mkdir()

    def land(self, rows: Sequence[dict] | pa.Table) -> DataFrame:
        """Write a file with a later mtime than all previous files and return the stream."""
        file_number = next(self._file_numbers)
        path = self.folder / f"{file_number}.parquet"
        pq.write_table(
            rows if isinstance(rows, pa.Table) else to_arrow_table(self.table, rows),
            path,
        )
        os.utime(path, (1_700_000_000 + file_number, 1_700_000_000 + file_number))
        return self.stream()

    def stream(self, files_per_delivery: int | None = None) -> DataFrame:
        return self.source(max_files=files_per_delivery).stream()

    def source(self, **ingest_options) -> FileSource:
        schema = TABLE_SCHEMAS[self.table]
        return FileSource(
            self.spark,
            str(self.folder),
            "parquet",
            schema,
            IngestOptions(**ingest_options),
        )


def drop_last_commit(job_dir: str | Path) -> None:
    """Simulate a crash after the last micro-batch was processed but before Spark committed it."""
    commits_dir = Path(job_dir) / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in list(commits_dir.iterdir()):
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def assert_bounded_batches(loaded_files: list[tuple[int, int]], limit: int) -> None:
    """Assert that micro-batches respect `limit` and no two adjacent ones would fit in one.

    `loaded_files` holds a (batch ID, size) pair per file, in load order. A single-file
    micro-batch may exceed the limit.
    """
    groups = itertools.groupby(loaded_files, key=lambda file: file[0])
    sizes_by_batch = {
        batch_id: [size for _, size in files] for batch_id, files in groups
    }
    assert list(sizes_by_batch) == list(range(1, len(sizes_by_batch) + 1))
    assert all(
        sum(sizes) <= limit or len(sizes) == 1 for sizes in sizes_by_batch.values()
    )
    assert all(
        sum(first + second) > limit
        for first, second in itertools.pairwise(sizes_by_batch.values())
    )


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict]:
    """Submit `check` for the `case` parameter of every selected test using the calling fixture.

    Spark jobs on small data are mostly idle, so running several concurrently takes little
    longer than running one.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(check, case) for case in cases}
    pool.shutdown(cancel_futures=True)


def open_dataset(folder: Path) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in TABLE_SCHEMAS:
        conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return conn


def assert_matches(df: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert that `df` matches the schema and rows of a SQL query, and return its row count."""
    conn.register("found", df.toArrow())
    conn.execute(f"CREATE OR REPLACE TABLE expected AS {sql}")
    schema_sql = "SELECT column_name, column_type FROM (DESCRIBE {}) ORDER BY ALL"
    assert _fetch(conn, schema_sql.format("found")) == _fetch(
        conn, schema_sql.format("expected")
    )
    exact_cols = ", ".join(
        f'"{name}"' for name, dtype in df.dtypes if dtype != "double"
    )
    double_cols = [f'"{name}"' for name, dtype in df.dtypes if dtype == "double"]
    for left, right in (("found", "expected"), ("expected", "found")):
        diff_sql = f"SELECT {exact_cols} FROM {left} EXCEPT ALL SELECT {exact_cols} FROM {right} LIMIT 5"
        assert _fetch(conn, diff_sql) == [], f"rows that are only in {left}"
    for column in double_cols:
        values_sql = f"SELECT {column} FROM {{}} ORDER BY {exact_cols}"
        actual, expected = (
            [value for (value,) in _fetch(conn, values_sql.format(table))]
            for table in ("found", "expected")
        )
        assert actual == pytest.approx(expected, rel=1e-9, abs=1e-12)
    return _fetch(conn, "SELECT count(*) FROM found")[0][0]


def _fetch(conn: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return conn.execute(sql).fetchall()
