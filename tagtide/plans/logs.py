"""Plans for parsing and analyzing web server access logs."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.access_logs import LOG_FIELDS
from tagtide.operators import traffic
from tagtide.operators.decoding import decode_log_lines, parse_log_requests
from tagtide.session import new_scratch_path
from tagtide.sources.recordings import read_table, stream_table, stream_topic
from tagtide.streaming.ingest import TopicLogIngestJob
from tagtide.streaming.traffic import ErrorAlarmJob, TopPathsJob, VisitsJob
from tagtide.topics.broker import MESSAGE_TOPIC


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into its nine fields, flagging invalid lines."""
    parsed_df = decode_log_lines(read_table(spark, data_dir, "access_log_lines"))
    return parsed_df.select("line_id", "is_valid", *LOG_FIELDS)


def access_log_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log lines from the text topic into a table and dead-letter all other messages."""
    job = TopicLogIngestJob(spark, new_scratch_path(spark))
    return job.replay(stream_topic(spark, data_dir, MESSAGE_TOPIC)).outcomes()


def log_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most requested paths over a five-minute window sliding every minute."""
    job = TopPathsJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "access_log_lines")).lists()


def log_error_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag error rates above 25% over a five-minute window sliding every minute."""
    job = ErrorAlarmJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "access_log_lines")).windows()


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by client address with a 30-minute inactivity timeout."""
    job = VisitsJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "access_log_lines")).visits()


def log_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up request, byte and client address counts by hour and status, with subtotals."""
    return traffic.compute_traffic_rollup(
        parse_log_requests(read_table(spark, data_dir, "access_log_lines"))
    )


def log_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct client addresses per path."""
    return traffic.count_visitors_per_path(
        parse_log_requests(read_table(spark, data_dir, "access_log_lines"))
    )
