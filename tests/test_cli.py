import pyarrow.parquet as pq
import pytest

from tagtide.cli import build_parser, main
from tagtide.cli.stream_commands import COMMANDS, build_job
from tests.support import LandingZone, to_arrow_table, collect_sorted_rows, make_tweet


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test SparkSession and returns the stdout lines."""
    monkeypatch.setattr("tagtide.cli.build_session", lambda *_: spark)

    def run_command(*argv):
        main([str(arg) for arg in argv])
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_command_builds_job_with_default_settings(spark, tmp_path, name):
    command = COMMANDS[name]
    argv = [name, "--folder", str(tmp_path)]
    argv += ["--feed", "f"] if "feed" in command.inputs else []
    argv += ["--input", "i"] if "lines" in command.inputs else []
    argv += (
        ["--kafka", "k:1"]
        if command.subscription or "broker" in command.settings
        else []
    )
    job = build_job(spark, build_parser().parse_args(argv), command)
    for setting, default in command.settings.items():
        assert setting == "broker" or getattr(job, setting) == default


def test_parses_spark_conf_and_kafka_options_as_key_value_pairs():
    argv = ["--conf", "a=b=c", "consume", "--folder", "f", "--kafka", "k:1"]
    args = build_parser().parse_args(
        [*argv, "--kafka-option", "x=", "--kafka-option", "y=1"]
    )
    assert (args.conf, args.kafka_option) == ([("a", "b=c")], [("x", ""), ("y", "1")])


def test_word_count(run, spark, tmp_path):
    (tmp_path / "book.txt").write_text("b B a\nc\n")
    argv = [
        "--input",
        tmp_path / "book.txt",
        "--show",
        2,
        "--export",
        tmp_path / "counts",
    ]
    assert run("word-count", *argv) == ["a 1", "b 2"]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts"))) == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
    ]


def test_trending_applies_cli_options(run, spark, tmp_path):
    LandingZone(spark, tmp_path / "feed").land(
        [make_tweet(0, "#a #b #b", lang="de"), make_tweet(0, "#c")]
    )
    option_args = ["--lang", "de", "--window", 1, "--slide", 0.5, "--top", 1]
    path_args = ["--feed", tmp_path / "feed", "--folder", tmp_path / "job"]
    assert run("trending", *path_args, *option_args, "--finish") == [
        *("Window ending at 500 ms", "  1. #b (2)"),
        *("Window ending at 1000 ms", "  1. #b (2)"),
    ]


def test_relay_then_leaderboard(run, spark, tmp_path):
    LandingZone(spark, tmp_path / "feed").land([make_tweet(0, tags=["a", "b", "b"])])
    topic_args = ["--broker-folder", tmp_path / "broker", "--topic", "posts", "--once"]
    run(
        "relay",
        "--feed",
        tmp_path / "feed",
        "--folder",
        tmp_path / "relay",
        *topic_args
    )
    output = run(
        "leaderboard",
        "--folder",
        tmp_path / "board",
        "--start",
        "earliest",
        *topic_args
    )
    assert output == ["Refresh 0", "  1. b (2)", "  2. a (1)"]


def test_publish_then_consume(run, tmp_path):
    message = {"message_id": 1, "message_key": "k", "message_value": "hello"}
    pq.write_table(
        to_arrow_table("keyed_messages", [message]), tmp_path / "messages.parquet"
    )
    broker_args = ["--broker-folder", tmp_path / "broker"]
    consume_args = ["consume", "--folder", tmp_path / "job", "--once", *broker_args]
    assert "hello" not in "".join(run(*consume_args))
    (report,) = run("publish", "--input", tmp_path / "messages.parquet", *broker_args)
    assert report.startswith("message 1, key k: partition") and report.endswith(
        "offset 0"
    )
    assert "hello" in "".join(run(*consume_args))


def test_runs_plan_by_name(run, data_root):
    assert "n_seconds" in "".join(
        run("plan", "feed_outages", "--data", data_root / "sf0.001")
    )
