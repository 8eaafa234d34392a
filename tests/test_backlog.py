"""Tests for processing a backlog of files in a landing directory."""

import os

import pyarrow.parquet as pq
import pytest

from tagtide.functions.time import MAX_TIMESTAMP_MS, received_ms
from tagtide.sinks.folders import Folder
from tagtide.sources.feed import tweet_file_source
from tagtide.sources.files import IngestOptions
from tagtide.sources.text_files import line_file_source
from tagtide.streaming.backlog import Backlog
from tagtide.streaming.capture import CaptureJob, TextDumpJob
from tagtide.streaming.ingest import RawLinesJob
from tagtide.streaming.state import VersionedState
from tests.support import (
    LandingZone,
    assert_bounded_batches,
    collect_sorted_rows,
    make_tweet,
)


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path / "feed é 100%")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def make_tweets_at_seconds(*seconds):
    return [make_tweet(1000 * second, f"in second {second}") for second in seconds]


def test_capture_stops_without_reading_files_of_later_batches(spark, feed, folder):
    for seconds in ([7, 8], [0, 1], [20, 21], [1, 2, 2, 3], [5, 6], [9, 30]):
        feed.land(make_tweets_at_seconds(*seconds))
    job = CaptureJob(spark, folder, limit=4).run(feed.source(max_files=1), every_ms=10)
    assert collect_sorted_rows(job.audit()) == [
        (1000, 1, 1, 1),
        (2000, 2, 3, 2),
        (3000, 2, 5, 2),
    ]
    assert sorted(name[-9:] for name in job.backlog.waiting) == [
        "4.parquet",
        "5.parquet",
    ]


def test_capture_state_excludes_text_beyond_limit(spark, feed, folder, tmp_path):
    for seconds in ([9, 2, 5], [4, 0, 7, 2], [8, 1, 3, 0]):
        feed.land(make_tweets_at_seconds(*seconds))
    job = CaptureJob(spark, folder, limit=3)
    job.run(feed.source(max_files=1), stop_when=lambda: 1 in job.state)
    tables = map(pq.read_table, (tmp_path / "job").rglob("*.parquet"))
    buffered_texts = sorted(
        text for table in tables for text in table["text"].to_pylist()
    )
    assert buffered_texts == ["in second 0", "in second 2", "in second 2"]
    job = CaptureJob(spark, folder, limit=3).run(feed.source(max_files=1))
    assert job.is_done() and job.state.rows(job.state.last_delivery()).isEmpty()
    assert collect_sorted_rows(job.audit()) == [
        (1000, 2, 2, 2),
        (2000, 1, 3, 1),
        (3000, 2, 5, 2),
    ]


def test_resumes_partially_written_archive(spark, feed, folder, tmp_path, monkeypatch):
    for seconds in ([0, 1, 2], [2, 3, 4], [4, 5]):
        feed.land(make_tweets_at_seconds(*seconds))

    def make_job():
        return CaptureJob(spark, folder, limit=None)

    def get_archived_seconds():
        return [
            ms // 1000 - 1
            for (ms,) in collect_sorted_rows(
                make_job().archive.batch_lines(), "batch_ms"
            )
        ]

    make_job().run(feed.source(max_files=1), stop_when=lambda: True)
    assert get_archived_seconds() == [0, 1]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(VersionedState, "replace", lambda *_: 1 / 0)
        make_job().run(feed.source(max_files=1))
    assert get_archived_seconds() == [0, 1, 2, 2, 3]
    with pytest.raises(RuntimeError, match="cut short"):
        make_job().finish()
    make_job().replay(feed.source())
    assert get_archived_seconds() == [0, 1, 2, 2, 3, 4, 4, 5]
    assert len(list((tmp_path / "job").rglob("*.txt"))) == 6


def test_earliest_ms_handles_special_characters_in_file_names(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "day=1").mkdir(parents=True)
    line_template = '{"id":1,"created_at":"1970-01-01T00:00:00Z"%s}\n'
    timestamped_file = landing_dir / "day=1" / "a [1] 100%.json"
    mtime_only_file = landing_dir / "{b,c}é.json"
    timestamped_file.write_text(line_template % ',"received_at":"1970-01-01T00:00:07Z"')
    mtime_only_file.write_text(line_template % "")
    os.utime(mtime_only_file, (9, 9))
    (landing_dir / "keep-alive.json").write_text("\n")
    source = tweet_file_source(spark, str(landing_dir), "json")
    for expected_ms, file in (
        (7000, timestamped_file),
        (9000, mtime_only_file),
        (MAX_TIMESTAMP_MS, landing_dir / "keep-alive.json"),
    ):
        backlog = Backlog(source, Folder(spark, tmp_path / "no checkpoint"))
        backlog.refresh()
        assert backlog.earliest_ms(received_ms()) == expected_ms
        file.unlink()


def test_drains_backlog_in_bounded_micro_batches_and_archives_files(
    spark, tmp_path, folder
):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "loaded"
    landing_dir.mkdir()
    contents = {
        f"{n:02}.txt": "\n" + f"line {n}\n" * (30 if n == 5 else n % 4)
        for n in range(40)
    }
    for day, (name, content) in enumerate(contents.items()):
        (landing_dir / name).write_text(content)
        # Space mtimes a day apart so most files exceed Spark's default maxFileAge of one week.
        os.utime(landing_dir / name, (86_400 * day, 86_400 * day))
    source = line_file_source(
        spark,
        str(landing_dir),
        intake=IngestOptions(max_bytes=45, move_to=str(archive_dir)),
    )

    def read_archived_files():
        return {path.name: path.read_text() for path in archive_dir.rglob("*.txt")}

    job = RawLinesJob(spark, folder)
    job.run(source, stop_when=lambda: 4 in job.lines)
    assert (
        set()
        < set(read_archived_files())
        < {row.file_name[-6:] for row in job.files().collect()}
    )
    job = RawLinesJob(spark, folder).run(source)
    assert list(landing_dir.iterdir()) == [] and read_archived_files() == contents
    stored_lines = [
        (name[-6:], line)
        for name, line in collect_sorted_rows(job.lines.read(), "file_name", "line")
    ]
    assert stored_lines == [
        (name, line) for name in contents for line in contents[name].splitlines()
    ]
    assert job.lines.next_delivery() > 10
    assert_bounded_batches(
        collect_sorted_rows(job.files(), "delivery_no", "n_bytes"), 45
    )


def test_file_reusing_ingested_name_is_not_archived(spark, feed, folder, tmp_path):
    source = feed.source(move_to=str(tmp_path / "loaded"))
    feed.land(make_tweets_at_seconds(0))
    TextDumpJob(spark, folder).run(source)
    assert list(feed.folder.iterdir()) == []
    feed.land(make_tweets_at_seconds(1))
    reused_path = (feed.folder / "1.parquet").rename(feed.folder / "0.parquet")
    assert TextDumpJob(spark, folder).run(source).lines().count() == 1
    assert reused_path.exists()


def test_rejects_unknown_source_log_format(spark, feed, tmp_path):
    (log_dir := tmp_path / "checkpoint" / "sources" / "0").mkdir(parents=True)
    # Simulate a future version of the log format.
    (log_dir / "0").write_text('v2\n{"file":"0.parquet"}')
    with pytest.raises(RuntimeError, match="unknown format"):
        Backlog(feed.source(), Folder(spark, tmp_path / "checkpoint")).refresh()


def test_max_files_and_max_bytes_are_mutually_exclusive():
    with pytest.raises(ValueError, match="either"):
        IngestOptions(max_files=1, max_bytes=1)
