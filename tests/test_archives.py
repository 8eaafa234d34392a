import pytest

from tagtide.sinks import archive as archives
from tagtide.sinks.archive import TextArchive
from tagtide.sinks.folders import Folder
from tagtide.streaming.capture import CaptureJob, TextDumpJob
from tests.support import (
    LandingZone,
    make_dataframe,
    drop_last_commit,
    collect_sorted_rows,
    make_tweet,
)


def make_tweet_batch(second, size):
    return [make_tweet(second * 1000) for _ in range(size)]


def list_text_file_dirs(folder):
    return sorted(path.parent.name for path in folder.rglob("*.txt"))


def test_capture_stops_after_batch_that_exceeds_limit(spark, tmp_path, shown):
    feed = LandingZone(spark, tmp_path / "feed")
    for tweets in (
        make_tweet_batch(0, 6) + make_tweet_batch(1, 2),
        make_tweet_batch(1, 2) + make_tweet_batch(3, 5) + make_tweet_batch(4, 7),
        make_tweet_batch(5, 1),
    ):
        feed.land(tweets)
    job = CaptureJob(spark, str(tmp_path / "job"), limit=10)
    job.run(feed.stream(files_per_delivery=1), every_ms=10)
    running_totals = ((1000, 6), (2000, 10), (4000, 15))
    assert shown() == [f"{ms} ms: {n} tweets saved" for ms, n in running_totals]
    restarted_job = CaptureJob(spark, job.path, limit=10).replay(feed.stream())
    assert collect_sorted_rows(restarted_job.audit()) == [
        (1000, 6, 6, 6),
        (2000, 4, 10, 4),
        (4000, 5, 15, 5),
    ]


def test_interrupted_batch_is_written_to_one_file_exactly_once(spark, tmp_path):
    feed = LandingZone(spark, tmp_path / "feed")
    feed.land(
        [make_tweet(0, "a\r\nb\rc\n"), make_tweet(1000, ""), make_tweet(1001, None)]
    )
    feed.land(
        [make_tweet(1999, " d "), make_tweet(1999, " d "), make_tweet(5000, "e\r")]
    )
    job_dir = str(tmp_path / "job")
    stopped_job = CaptureJob(spark, job_dir, limit=None).run(
        feed.stream(1), stop_when=lambda: True
    )
    # A plain streaming DataFrame does not expose its backlog, so no batch is written yet.
    assert list_text_file_dirs(tmp_path / "job") == []
    assert stopped_job.state.rows(0).count() == 2
    job = (
        CaptureJob(spark, job_dir, limit=None)
        .replay(feed.stream())
        .replay(feed.stream())
    )
    assert list_text_file_dirs(tmp_path / "job") == [
        "batch_ms=1000",
        "batch_ms=2000",
        "batch_ms=6000",
    ]
    assert collect_sorted_rows(job.archive.batch_lines()) == [
        *((1000, ""), (1000, "a"), (1000, "b"), (1000, "c")),
        *((2000, ""), (2000, " d "), (2000, " d "), (6000, "e")),
    ]


@pytest.mark.parametrize("can_join", [True, False])
def test_skewed_batch_produces_one_file_regardless_of_writer_count(
    spark, tmp_path, monkeypatch, can_join
):
    original_join_files = Folder.join_files
    part_counts = []

    def spy_join_files(folder, names, name):
        part_counts.append(len(names))
        original_join_files(folder, names, name)

    monkeypatch.setattr(Folder, "join_files", spy_join_files)
    if not can_join:
        monkeypatch.setattr(Folder, "can_join_files", lambda _: False)
    texts = [f"{n} begins\n{n} ends" for n in range(3000)]
    skewed_df = make_dataframe(
        spark, batch_ms=[1000, *[2000] * 3000, 3000], text=["first", *texts, "last"]
    )
    TextArchive(Folder(spark, tmp_path)).append(skewed_df.coalesce(1), 0)
    assert part_counts == [3] * can_join
    assert list_text_file_dirs(tmp_path) == [
        "batch_ms=1000",
        "batch_ms=2000",
        "batch_ms=3000",
    ]
    lines = (
        (tmp_path / "batches/batch_ms=2000/delivery-0-0.txt").read_text().splitlines()
    )
    assert sorted(map("\n".join, zip(lines[::2], lines[1::2], strict=True))) == sorted(
        texts
    )


def test_text_dump_is_idempotent_on_micro_batch_replay(spark, tmp_path):
    feed = LandingZone(spark, tmp_path / "feed")
    job_dir = str(tmp_path / "job")
    TextDumpJob(spark, job_dir).run(
        feed.land([make_tweet(0, "é\nb"), make_tweet(0, None)])
    )
    drop_last_commit(job_dir)
    job = TextDumpJob(spark, job_dir).run(
        feed.land([make_tweet(999, ""), make_tweet(1000, "c")])
    )
    assert collect_sorted_rows(job.sizes()) == [(1000, 3, 6), (2000, 1, 2)]


@pytest.fixture
def archive(spark, tmp_path):
    text_archive = TextArchive(Folder(spark, tmp_path))
    texts_df = make_dataframe(
        spark, batch_ms=[1000, 1000, 60_000, 61_000], text=["a\nb", "", "a", "é"]
    )
    text_archive.append(texts_df, 0)
    return text_archive


def test_compaction_skips_latest_minute_unless_requested(spark, archive):
    lines_before = collect_sorted_rows(archive.lines())
    archive.compact()
    assert collect_sorted_rows(archive.compacted_sizes()) == [(0, 2, 4, 3)]
    assert collect_sorted_rows(archive.batch_lines()) == [(61_000, "é")]
    assert collect_sorted_rows(archive.lines()) == lines_before
    retired_paths = [
        f"{archive.batches.path}/batch_ms={ms}/delivery-0-0.txt"
        for ms in (1000, 60_000)
    ]
    assert collect_sorted_rows(archive.retired_files()) == [
        (f"file:{path}",) for path in retired_paths
    ]

    archive.append(
        make_dataframe(spark, batch_ms=[62_000, 2000], text=["f", "straggler"]), 1
    )
    for _ in range(2):
        archive.compact(include_newest=True)
        assert collect_sorted_rows(archive.compacted_sizes()) == [
            (0, 3, 5, 12),
            (60_000, 2, 2, 3),
        ]
        assert archive.batch_lines().isEmpty()


def test_compaction_keeps_source_files_on_line_count_mismatch(archive, monkeypatch):
    lines_before = collect_sorted_rows(archive.batch_lines())
    original_check = archives._check_line_counts

    def check_with_missing_line(folders, written_df):
        original_check(folders, written_df.filter("line <> 'b'"))

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="number of lines"
    ):
        patch.setattr(archives, "_check_line_counts", check_with_missing_line)
        archive.compact(include_newest=True)
    assert collect_sorted_rows(archive.batch_lines()) == lines_before
    assert archive.compacted_lines().isEmpty()
    archive.compact(include_newest=True)
    assert collect_sorted_rows(archive.compacted_lines(), "line") == sorted(
        (line,) for _, line in lines_before
    )
