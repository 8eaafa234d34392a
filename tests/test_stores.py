import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, floor

from tagtide.sinks.folders import Folder
from tagtide.sinks.partitions import PartitionedTable
from tagtide.sinks.tables import AppendTable, UpsertTable
from tagtide.sources.feed import stream_tweets
from tagtide.sources.text_files import read_lines, stream_lines
from tagtide.streaming.ingest import CsvIngestJob
from tagtide.streaming.stores import (
    FeedTweetStoreJob,
    LatestValuesJob,
    TweetStoreJob,
    WordCountJob,
)
from tests.support import (
    LandingZone,
    to_dataframe,
    make_dataframe,
    lines,
    drop_last_commit,
    record,
    collect_sorted_rows,
    make_tweet,
)


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(Folder(spark, tmp_path), "id bigint")
    failing_df = spark.range(4, numPartitions=4).filter(
        assert_true(col("id") < 3).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, 0)
    assert 0 not in table and collect_sorted_rows(table.read()) == []
    table.append(spark.range(2), 0)
    table.append(spark.range(5), 0)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def make_partitioned_table(spark, tmp_path):
    return PartitionedTable(
        Folder(spark, tmp_path), "id bigint", floor(col("id") / 100)
    )


def test_partition_and_batch_reads_are_complete_for_any_key_range(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    min_long = -(2**63)
    max_long = 2**63 - 1
    batches = [[3, 4], [-5, 2], [], [min_long, 7, max_long], [1000], [15, 16, 900]]
    for batch_id, ids in enumerate(batches):
        table.append(spark.createDataFrame([(n,) for n in ids], "id bigint"), batch_id)
        assert collect_sorted_rows(table.read([batch_id])) == [(n,) for n in ids]
    all_ids = sorted(n for ids in batches for n in ids)
    for partitions in ([0], [-1, 0, 0], [9, 10], [5], []):
        assert collect_sorted_rows(table.read_blocks(partitions)) == [
            (n,) for n in all_ids if n // 100 in partitions
        ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "id"
    )
    assert table.read().count() == len(all_ids) and table.next_delivery() == len(
        batches
    )


def test_read_blocks_prunes_other_partitions(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    for batch_id in range(8):
        table.append(spark.range(200 * batch_id, 200 * batch_id + 200), batch_id)
    latest_df = table.read_blocks([15, 16])
    assert latest_df.count() == 100 and len(latest_df.inputFiles()) == 1


def test_retry_completes_batch_that_failed_between_partitions(
    spark, tmp_path, monkeypatch
):
    table = make_partitioned_table(spark, tmp_path)
    original_try_adopt = Folder.try_adopt
    table.append(spark.range(1), 0)

    def failing_try_adopt(folder, staged, name, disposable=False):
        assert name != "block=2", "the machine is lost"
        return original_try_adopt(folder, staged, name, disposable)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="machine"):
        patch.setattr(Folder, "try_adopt", failing_try_adopt)
        table.append(spark.range(1, 400), 1)
    assert 1 not in table and table.next_delivery() == 1
    table.append(spark.range(0), 1)
    assert 1 in table and collect_sorted_rows(table.read()) == [
        (n,) for n in range(400)
    ]


def test_publishing_never_overwrites(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError), Folder(spark, tmp_path).publishing(
        "taken"
    ) as staged:
        staged.write_note({})
    assert list((tmp_path / "taken").iterdir()) == []


def test_upsert_table_reads_are_consistent_across_compactions(spark, tmp_path):
    def merge(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        Folder(spark, tmp_path), "key string, n bigint", merge, fan_in=2
    )
    assert collect_sorted_rows(table.read()) == []
    for batch_id in range(7):
        for _ in range(2):
            table.upsert(
                make_dataframe(spark, key=["all", "all", f"k{batch_id}"], n=[1, 2, 1]),
                batch_id,
            )
        per_batch_rows = [(f"k{i}", 1) for i in range(batch_id + 1)]
        assert collect_sorted_rows(table.read()) == [
            ("all", 3 * (batch_id + 1)),
            *per_batch_rows,
        ]
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert input_dirs == {"tier=2/delivery=0", "tier=1/delivery=2", "tier=0/delivery=6"}


def test_upsert_table_read_fails_on_missing_batch(spark, tmp_path):
    table = UpsertTable(Folder(spark, tmp_path), "id bigint", lambda df: df.distinct())
    for batch_id in (0, 2):
        table.upsert(spark.range(1), batch_id)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_store_keeps_first_received_tweet_and_backfills_only_missing_ids(
    spark, tmp_path
):
    feed = LandingZone(spark, tmp_path / "feed")
    job_dir = str(tmp_path / "job")
    TweetStoreJob(spark, job_dir).run(
        feed.land([make_tweet(9, "second", id=1), make_tweet(5, "first", id=1)])
    )
    exports_df = to_dataframe(
        spark, "tweet_csv_lines", lines("1,csv,0", "2,old,1", "2,new,2", "3,a,b,4")
    )
    job = TweetStoreJob(spark, job_dir)
    job.backfill(exports_df)
    job.backfill(exports_df)
    job.run(
        feed.land([make_tweet(10**9, "again", id=1), make_tweet(10**9, "first", id=4)])
    )
    assert collect_sorted_rows(job.tweets(), "id", "text", "lang", "origin") == [
        (1, "first", "en", "feed"),
        (2, "new", None, "csv"),
        (4, "first", "en", "feed"),
    ]


def test_delete_applies_when_it_arrives_before_tweet(spark, tmp_path):
    def make_tweet_json(tweet_id, text):
        return (
            f'{{"id":{tweet_id},"text":"{text}","created_at":"1970-01-01T00:00:00Z"}}'
        )

    landing = LandingZone(spark, tmp_path / "files", "feed_lines")
    job_dir = str(tmp_path / "job")
    delete_events = [
        '{"delete":{"id":1}}',
        '{"delete":{"id":9}}',
        '{"delete":{"id":"2"}}',
    ]
    FeedTweetStoreJob(spark, job_dir).run(
        landing.land(lines(*delete_events, make_tweet_json(2, "old")))
    )
    job = FeedTweetStoreJob(spark, job_dir).run(
        landing.land(lines(make_tweet_json(1, "x"), make_tweet_json(2, "new")))
    )
    assert collect_sorted_rows(job.tweets(), "id", "text") == [(2, "new")]


def test_stale_record_does_not_overwrite_tombstone(spark, tmp_path):
    topic = LandingZone(spark, tmp_path / "topic", "topic_records")
    job_dir = str(tmp_path / "job")
    first_batch = [
        record(None, 5, b"7"),
        record("a", 5, b"07"),
        record("b", 5, b""),
        record("c", 5),
    ]
    LatestValuesJob(spark, job_dir).run(topic.land(first_batch))
    second_batch = [
        record("stale", 4, b"7"),
        record("tie", 5, b"07", partition_no=1, record_offset=0),
    ]
    job = LatestValuesJob(spark, job_dir).run(topic.land(second_batch))
    assert collect_sorted_rows(job.values()) == [("", "b", 5), ("07", "tie", 5)]


def test_word_count_skips_already_processed_files(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "loads", "book_lines")
    job_dir = str(tmp_path / "job")
    book_lines = lines("A a", "b", file_name="one")
    WordCountJob(spark, job_dir).run(landing.land(book_lines))
    drop_last_commit(job_dir)
    job = WordCountJob(spark, job_dir).run(
        landing.land(book_lines + lines("a", file_name="two"))
    )
    assert collect_sorted_rows(job.stored.read()) == [("a", 3, 2), ("b", 1, 1)]


def test_ingest_loads_only_new_files_and_quarantines_raw_lines(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    job_dir = str(tmp_path / "job")
    landing_dir.mkdir()
    header = "id,text,timestamp"
    (landing_dir / "a.csv").write_text(f"{header}\r\n1,a,5\r\n")
    CsvIngestJob(spark, job_dir).run(stream_lines(spark, str(landing_dir)))
    (landing_dir / "b.csv").write_text("2,b,6\n\n")
    job = CsvIngestJob(spark, job_dir).run(stream_lines(spark, str(landing_dir)))
    assert collect_sorted_rows(job.accepted.read(), "id", "text", "timestamp_ms") == [
        (1, "a", 5),
        (2, "b", 6),
    ]
    rejected = collect_sorted_rows(job.quarantine.read(), "file_name", "line")
    assert [(name[-5:], line) for name, line in rejected] == [
        ("a.csv", header),
        ("b.csv", ""),
    ]


def test_read_lines_extracts_line_number_and_preserves_content(spark, tmp_path):
    (tmp_path / "a.txt").write_text("     1\ta\tb \n2\t\nno number\tc\n12\n")
    actual = collect_sorted_rows(
        read_lines(spark, str(tmp_path), numbered=True), "line_id", "line"
    )
    assert actual == [(None, "12"), (None, "no number\tc"), (1, "a\tb "), (2, "")]


def test_json_tweets_use_file_modification_time_as_received_time(spark, tmp_path):
    feed_path = tmp_path / "feed.json"
    feed_path.write_text(
        '{"id":1,"created_at":"1970-01-01T00:00:07Z"}\n\n{"limit":{"missed":2}}\n'
    )
    job = TweetStoreJob(spark, str(tmp_path / "job")).run(
        stream_tweets(spark, str(feed_path), "json")
    )
    mtime_ms = feed_path.stat().st_mtime_ns // 10**6
    assert collect_sorted_rows(job.tweets(), "id", "created_ms", "received_ms") == [
        (1, 7000, mtime_ms)
    ]
