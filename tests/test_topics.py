import itertools
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, lit, timestamp_millis

from tagtide.operators.decoding import decode_payloads
from tagtide.operators.topic_health import compute_consumer_positions, audit_offsets
from tagtide.plans.catalog import PLANS
from tagtide.plans.sql import load_expected_sql
from tagtide.streaming.ingest import PayloadRepairJob
from tagtide.streaming.leaderboards import LeaderboardJob
from tagtide.streaming.relay import ConsumeJob, FanOutJob, LatencyJob, RelayJob
from tagtide.topics import kafka
from tagtide.topics.folder import FolderBroker
from tagtide.topics.publishing import build_delivery_report, publish_table
from tests.support import (
    LandingZone,
    to_dataframe,
    assert_matches,
    drop_last_commit,
    open_dataset,
    record,
    collect_sorted_rows,
    make_tweet,
)


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "broker"), partitions=3)


def messages(spark, *rows):
    columns = ("message_id", "message_key", "message_value")
    return to_dataframe(
        spark, "keyed_messages", [dict(zip(columns, row)) for row in rows]
    )


def assert_valid_partition_assignment(assignments, in_order=False):
    """Assert that offsets are contiguous from zero and each non-null key maps to one partition.

    `assignments` holds (key, message ID, partition, offset) rows. If `in_order` is set,
    offsets must also increase with message ID within each non-null key.
    """
    offsets_by_partition = defaultdict(list)
    records_by_key = defaultdict(list)
    for key, message_id, partition, offset in assignments:
        offsets_by_partition[partition].append(offset)
        records_by_key[key].append((message_id, partition, offset))
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    records_by_key.pop(None, None)
    for records in records_by_key.values():
        assert len({partition for _, partition, _ in records}) == 1
        if in_order:
            assert all(a[2] < b[2] for a, b in itertools.pairwise(sorted(records)))


def test_published_messages_are_stored_unchanged_and_in_order(spark, data_root):
    dataset = data_root / "sf0.01"
    report_df = PLANS["message_publish_job"](spark, str(dataset))
    published_df = report_df.select("message_id", "message_key", "message_value")
    assert_matches(published_df, open_dataset(dataset), "SELECT * FROM keyed_messages")
    assignments = collect_sorted_rows(
        report_df, "message_key", "message_id", "partition_no", "record_offset"
    )
    assert_valid_partition_assignment(assignments, in_order=True)


def test_relay_reports_every_tweet_with_partition_and_offset(spark, data_root):
    dataset = data_root / "sf0.01"
    report_df = PLANS["tweet_relay_job"](spark, str(dataset))
    database = open_dataset(dataset)
    values_df = report_df.select("id", "record_value").toDF(
        "message_id", "message_value"
    )
    keys_df = report_df.select("id", "record_key").toDF("message_id", "message_key")
    assert_matches(values_df, database, load_expected_sql("encode_tweet_json"))
    assert_matches(keys_df, database, load_expected_sql("epoch_millis_key"))
    assert_valid_partition_assignment(
        collect_sorted_rows(
            report_df, "record_key", "id", "partition_no", "record_offset"
        )
    )


def test_second_publish_continues_from_end_offsets(spark, broker):
    first_batch = [(3, "k", None), (1, "k", ""), (2, None, "a\nb"), (4, "", "é")]
    second_batch = [(5, "k", "again"), (6, "other", "x"), (7, None, None)]
    publish_table(broker, messages(spark, *first_batch))
    assert publish_table(broker, messages(spark, *second_batch)).count() == len(
        second_batch
    )
    report_df = build_delivery_report(broker.read("topic"))
    assert collect_sorted_rows(
        report_df, "message_id", "message_key", "message_value"
    ) == sorted(first_batch + second_batch)
    assignments = collect_sorted_rows(
        report_df, "message_key", "message_id", "partition_no", "record_offset"
    )
    assert_valid_partition_assignment(assignments, in_order=True)


def test_publish_writes_messages_once_without_reading_them_back(
    spark, broker, monkeypatch
):
    calls = []

    def spy_on(cls, method_name):
        original = getattr(cls, method_name)

        def wrapper(*args):
            calls.append(cls)
            return original(*args)

        monkeypatch.setattr(cls, method_name, wrapper)

    messages_df = spark.range(3000, numPartitions=5).selectExpr(
        "id AS message_id",
        "if(id % 3 = 0, 'hot', string(id)) AS message_key",
        "'payload' AS message_value",
        "timestamp_millis(id) AS sent_at",
    )
    spy_on(type(messages_df), "checkpoint")
    spy_on(DataFrameWriter, "parquet")
    spy_on(DataFrameReader, "parquet")
    for in_order in (False, True, False):
        broker.publish("topic", messages_df, in_order=in_order)
    # The only reader call in each publish builds the lazy report it returns.
    assert calls == [DataFrameWriter, DataFrameReader] * 3
    report_df = build_delivery_report(broker.read("topic"))
    assignments = collect_sorted_rows(
        report_df, "message_key", "message_id", "partition_no", "record_offset"
    )
    assert len(assignments) == 9000
    assert_valid_partition_assignment(assignments)


def test_relay_and_leaderboard_resume_independently(spark, broker, tmp_path):
    feed = LandingZone(spark, tmp_path / "feed")

    def run_relay(*tweets):
        RelayJob(spark, str(tmp_path / "relay"), broker=broker).run(feed.land(tweets))

    def run_leaderboard():
        job = LeaderboardJob(spark, str(tmp_path / "board"))
        return collect_sorted_rows(job.run(broker.subscribe(["twitter"])).board())

    run_relay(make_tweet(0, None, ["skipped"]))
    assert not (tmp_path / "broker" / "twitter").exists()
    assert run_leaderboard() == []
    run_relay(make_tweet(0, 'a \\"\x00', ["a", "a", "B"]))
    assert run_leaderboard() == [("B", 1, 2), ("a", 2, 1)]
    drop_last_commit(tmp_path / "relay")
    drop_last_commit(tmp_path / "board")
    run_relay(make_tweet(1, "b", ["B", "B"]))
    assert run_leaderboard() == [("B", 3, 1), ("a", 2, 2)]


def test_leaderboard_supports_rocksdb_state_store(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    topic = LandingZone(session, tmp_path / "topic", "topic_records")
    for tags in (["a", "b"], ["b"]):
        job = LeaderboardJob(session, str(tmp_path / "job"))
        job.run(topic.land([record({"hashtags": tags})]))
    assert collect_sorted_rows(job.board()) == [("a", 1, 2), ("b", 2, 1)]


def test_relay_with_new_checkpoint_at_same_path_is_not_treated_as_replay(
    spark, broker, tmp_path
):
    feed = LandingZone(spark, tmp_path / "feed")
    RelayJob(spark, str(tmp_path / "relay"), broker=broker).run(
        feed.land([make_tweet(0)])
    )
    (tmp_path / "relay").rename(tmp_path / "former relay")
    job = RelayJob(spark, str(tmp_path / "relay"), broker=broker).run(feed.stream())
    assert collect_sorted_rows(job.report(), "record_offset") == [(0,), (1,)]


def test_consumer_starting_at_latest_offsets_skips_no_records_after_restart(
    spark, broker, tmp_path
):
    job_dir = str(tmp_path / "job")

    def produce(*partition_offsets):
        records = [
            record("abc", partition_no=p, record_offset=o) for p, o in partition_offsets
        ]
        broker.restore("twitter", to_dataframe(spark, "topic_records", records))

    def consume():
        return ConsumeJob(spark, job_dir).run(
            broker.subscribe(["twitter"], "latest", job_dir)
        )

    produce((0, 7), (0, 9), (1, 4))
    assert consume().messages.read().isEmpty()
    produce((0, 12), (2, 5))
    job = consume()
    assert collect_sorted_rows(
        job.messages.read(), "partition_no", "record_offset"
    ) == [(0, 12), (2, 5)]
    assert collect_sorted_rows(
        compute_consumer_positions(broker.start_offsets(job_dir), job.messages.read())
    ) == [
        ("twitter", 0, 10, 1, 3, 13),
        ("twitter", 1, 5, 0, 0, 5),
        ("twitter", 2, 0, 1, 3, 6),
    ]


def test_consumer_passes_messages_to_output_callback(spark, tmp_path):
    received_batches = []
    topic = LandingZone(spark, tmp_path / "topic", "topic_records")
    job = ConsumeJob(
        spark,
        str(tmp_path / "job"),
        output=lambda df, batch_id: received_batches.append(
            (batch_id, collect_sorted_rows(df, "message_value"))
        ),
    )
    job.run(topic.land([record(" a\n"), record(None)]))
    job.run(topic.land([record(b"\xff")]))
    assert received_batches == [(0, [(None,), (" a\n",)]), (1, [("\ufffd",)])]


def test_fan_out_sinks_are_consistent_after_partial_failure(
    spark, broker, tmp_path, monkeypatch
):
    feed = LandingZone(spark, tmp_path / "feed")
    job = FanOutJob(spark, str(tmp_path / "job"), broker=broker)
    feed.land(
        [
            make_tweet(0, "a\nb", ["t"]),
            make_tweet(1, "\U0001f600", lang="de"),
            make_tweet(2, None, ["t"]),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(broker, "publish", lambda *_: 1 / 0)
        job.run(feed.stream())
    job.run(feed.land([make_tweet(3, "", ["t"]), make_tweet(60_000, "last")]))
    assert collect_sorted_rows(job.account()) == [(0, 3, 5, 3, 2), (60_000, 1, 4, 4, 0)]


def test_repaired_payloads_are_republished_as_valid_json(spark, broker, tmp_path):
    # The malformed payloads are synthetic.
    malformed_records = [
        record(r'{"id":1,"hashtags":["a"],"text":"\m/","timestamp":5}'),
        record("junk"),
    ]
    topic = LandingZone(spark, tmp_path / "topic", "topic_records")
    job = PayloadRepairJob(spark, str(tmp_path / "job"), broker=broker)
    job.run(topic.land([*malformed_records, record({"id": 2})]))
    drop_last_commit(job.path)
    job.run(topic.stream())
    republished_df = decode_payloads(broker.read("twitter"))
    fields = ("id", "hashtags", "text", "timestamp_ms")
    assert collect_sorted_rows(republished_df, *fields) == [("1", ["a"], r"\m/", 5)]
    assert collect_sorted_rows(job.quarantine.read(), "record_value") == [(b"junk",)]


def test_latency_join_is_independent_of_stream_arrival_order(spark, tmp_path):
    feed = LandingZone(spark, tmp_path / "feed")
    topic = LandingZone(spark, tmp_path / "topic", "topic_records")
    job = LatencyJob(spark, str(tmp_path / "job"))
    first_tweet = make_tweet(100_000, id=1)
    job.run(
        feed.land([first_tweet, first_tweet, make_tweet(10**9)]),
        topic.land([record({"id": "2"}, 500)]),
    )
    drop_last_commit(job.path)
    records = [record({"id": 1}, ms) for ms in (39_999, 40_000, 160_000, 160_001)]
    job.run(feed.land([first_tweet, make_tweet(700, id=2)]), topic.land(records))
    actual = collect_sorted_rows(job.pairs.read(), "id", "received_ms", "lag_ms")
    assert actual == [(1, 100_000, -60_000), (1, 100_000, 60_000), (2, 700, -200)]


def test_offset_audit_handles_large_offset_gaps(spark):
    rows = [
        (5, 10, None),
        (6, 10, None),
        (8191, 9, "a"),
        (8192, 8, "a"),
        (10**12, 8, "a"),
    ]
    records = [record(value, ms, record_offset=offset) for offset, ms, value in rows]
    (audit,) = audit_offsets(to_dataframe(spark, "topic_records", records)).collect()
    assert audit[2:] == (5, 5, 10**12, 10**12 - 9, 2, 2, 2)


def test_kafka_options(spark):
    kafka_broker = kafka.KafkaBroker(
        spark, "kafka.example:9092", {"maxOffsetsPerTrigger": "9"}
    )
    common_options = {
        "kafka.bootstrap.servers": "kafka.example:9092",
        "maxOffsetsPerTrigger": "9",
    }
    assert kafka_broker.sink_options("t") == {
        **common_options,
        "kafka.acks": "all",
        "topic": "t",
    }
    assert kafka_broker.source_options(["a", "b"], "latest") == {
        **common_options,
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }


def test_kafka_round_trip_matches_folder_broker_schema(spark, broker):
    kafka_df = kafka.to_kafka(messages(spark, (7, "k", None))).select(
        col("key").cast("binary"),
        col("value").cast("binary"),
        "headers",
        lit("t").alias("topic"),
        lit(1).alias("partition"),
        lit(2).cast("bigint").alias("offset"),
        timestamp_millis(lit(0)).alias("timestamp"),
    )
    result_df = kafka.from_kafka(kafka_df)
    assert result_df.dtypes == broker.read("t").dtypes
    assert collect_sorted_rows(result_df.drop("record_time")) == [
        (b"k", None, "t", 1, 2, 7)
    ]
