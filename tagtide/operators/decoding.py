"""Decode raw lines and topic records into typed rows.

Malformed input never fails a job. Each decoder preserves its input columns, adds the parsed
columns, and sets `is_valid` to indicate whether parsing succeeded. If it failed, all parsed columns
are null. The decoders support both batch and streaming DataFrames.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    nullif,
    size,
    split,
    try_to_timestamp,
    unix_millis,
    when,
)

from tagtide.functions.access_logs import (
    LOG_FIELDS,
    extract_log_fields,
    parse_log_time_ms,
    extract_request_path,
    parse_response_bytes,
)
from tagtide.functions.json_text import is_valid_json, parse_object
from tagtide.functions.payloads import decode_payload, parse_numeric_id, recover_payload
from tagtide.functions.text import decode_utf8, extract_entity_hashtags, parse_integer

_FEED_FIELDS = (
    "id: bigint, text: string, lang: string, created_at: string, "
    "hashtag_entities: array<struct<text: string>>"
)
_NOTICE_FIELDS = "delete: struct<id: bigint>, limit: struct<missed: bigint>"
_FEED_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
_FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator so predicate pushdown cannot duplicate a costly `expr`."""
    return df.withColumn(name, explode(array(expr)))


def _flatten_parsed(
    df: DataFrame, is_valid: Column, fields: Mapping[str, Column]
) -> DataFrame:
    valid_fields = {
        name: when(col("is_valid"), field) for name, field in fields.items()
    }
    flagged = df.withColumn("is_valid", coalesce(is_valid, lit(False)))
    return flagged.withColumns(valid_fields).drop("parsed")


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode each topic record's key and value as UTF-8 into `message_key` and `message_value`."""
    return records.withColumns(
        {
            "message_key": decode_utf8(col("record_key")),
            "message_value": decode_utf8(col("record_value")),
        }
    )


def decode_payloads(records: DataFrame) -> DataFrame:
    """Parse JSON record values into `id` (as a string), `hashtags`, `text` and `timestamp_ms`."""
    parsed = col("parsed")
    return _flatten_parsed(
        _with_pushdown_barrier(
            records, "parsed", decode_payload(decode_utf8(col("record_value")))
        ),
        parsed.isNotNull(),
        {
            "id": parsed["id"],
            "hashtags": parsed["hashtags"],
            "text": parsed["text"],
            "timestamp_ms": parsed["timestamp"],
        },
    )


def topic_tweets(records: DataFrame) -> DataFrame:
    """Return valid payloads that have a tweet id, with `id` parsed as a number."""
    tweet_id = parse_numeric_id(col("id"), decode_utf8(col("record_value")))
    return _with_pushdown_barrier(decode_payloads(records), "id", tweet_id).filter(
        col("id").isNotNull()
    )


def extract_hashtag_uses(
    records: DataFrame, decode: Callable[[DataFrame], DataFrame] = decode_payloads
) -> DataFrame:
    """Return one row per `hashtag` occurrence in the payloads that `decode` accepts.

    Payloads without a non-empty array cannot have hashtags and are filtered out before parsing.
    """
    candidates = records.filter(col("record_value").cast("string").rlike(r"\[(?!\])"))
    occurrences = decode(candidates).withColumn("hashtag", explode("hashtags"))
    return occurrences.filter(col("hashtag").isNotNull())


def recover_payloads(records: DataFrame) -> DataFrame:
    """Return records whose value is invalid JSON, with tweet fields recovered where possible."""
    value = decode_utf8(col("record_value"))
    parsed = col("parsed")
    return _flatten_parsed(
        _with_pushdown_barrier(
            records.filter(~is_valid_json(value)), "parsed", recover_payload(value)
        ),
        parsed.isNotNull(),
        {name: parsed[name] for name in ("id", "hashtags", "text", "timestamp_ms")},
    )


def decode_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse the feed's JSON lines into `id`, `text`, `lang`, `created_ms` and `hashtags`."""
    parsed = col("parsed")
    created_at = try_to_timestamp(parsed["created_at"], lit(_FEED_TIME_FORMAT))
    created_ms = when(
        parsed["created_at"].rlike(_FEED_TIME_PATTERN), unix_millis(created_at)
    )
    entities = parsed["hashtag_entities"]
    has_valid_entities = entities.isNull() | forall(entities, isnotnull)
    return _flatten_parsed(
        _with_pushdown_barrier(
            lines, "parsed", parse_object(col("line"), _FEED_FIELDS)
        ).withColumn("created_ms", created_ms),
        parsed["id"].isNotNull() & col("created_ms").isNotNull() & has_valid_entities,
        {
            "id": parsed["id"],
            "text": parsed["text"],
            "lang": parsed["lang"],
            "created_ms": col("created_ms"),
            "hashtags": extract_entity_hashtags(entities),
        },
    )


def with_notice(decoded: DataFrame) -> DataFrame:
    """Add a `notice` column with the deletion or limit notice parsed from non-tweet feed lines."""
    notice = when(~col("is_valid"), parse_object(col("line"), _NOTICE_FIELDS))
    return _with_pushdown_barrier(decoded, "notice", notice)


def parse_feed_changes(lines: DataFrame) -> DataFrame:
    """Return the feed's tweets and deletion notices, with notices flagged as `deleted`."""
    return (
        with_notice(decode_feed_lines(lines))
        .withColumns(
            {"id": coalesce("id", "notice.delete.id"), "deleted": ~col("is_valid")}
        )
        .filter(col("id").isNotNull())
    )


def decode_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse comma-separated lines into `id`, `text` and `timestamp_ms`. Quoting is unsupported."""
    tweet_id, text, timestamp = (get("parsed", index) for index in range(3))
    int_cols = {"id": parse_integer(tweet_id), "timestamp_ms": parse_integer(timestamp)}
    return _flatten_parsed(
        _with_pushdown_barrier(lines, "parsed", split("line", ",", 4)).withColumns(
            int_cols
        ),
        col("id").isNotNull() & col("timestamp_ms").isNotNull(),
        {"id": col("id"), "text": text, "timestamp_ms": col("timestamp_ms")},
    )


def decode_log_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the nine access log fields as raw strings."""
    fields = {name: get("parsed", index) for index, name in enumerate(LOG_FIELDS)}
    return _flatten_parsed(
        _with_pushdown_barrier(lines, "parsed", extract_log_fields(col(line))),
        size("parsed") == len(LOG_FIELDS),
        {**fields, "ip": nullif(fields["ip"], lit(""))},
    )


def parse_log_requests(lines: DataFrame) -> DataFrame:
    """Return `time_ms`, `ip`, `path`, `status` and `n_bytes` for lines with a valid timestamp."""
    requests = _with_pushdown_barrier(
        decode_log_lines(lines), "time_ms", parse_log_time_ms(col("date_time"))
    )
    return requests.filter(col("time_ms").isNotNull()).select(
        "time_ms",
        "ip",
        extract_request_path(col("request")).alias("path"),
        "status",
        parse_response_bytes(col("bytes")).alias("n_bytes"),
    )
