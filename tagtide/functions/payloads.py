"""JSON encoding and decoding of the tweet payloads published to topics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    to_json,
    when,
)

from tagtide.functions.json_text import parse_object
from tagtide.functions.text import parse_integer

# Payload fields in wire order. Producers send the id as either a number or a string.
PAYLOAD_SCHEMA = "id: string, hashtags: array<string>, text: string, timestamp: bigint"
PAYLOAD_FIELD_NAMES = ("id", "hashtags", "text", "timestamp")

# Matches payloads from producers that escape quotes in the text but not backslashes.
_UNESCAPED_PAYLOAD_PATTERN = (
    r'(?s)\A\{"id":([0-9]{1,18}),"hashtags":\[((?:"[^"\\]*+"(?:,"[^"\\]*+")*+)?)\],'
    r'"text":"(.*)","timestamp":([0-9]{1,18})\}\z'
)


def encode_payload(
    tweet_id: Column, hashtags: Column, text: Column, timestamp: Column
) -> Column:
    """Serialise a tweet as compact, single-line JSON."""
    return to_json(
        struct(
            tweet_id.alias("id"),
            hashtags.alias("hashtags"),
            text.alias("text"),
            timestamp.alias("timestamp"),
        )
    )


def decode_payload(payload: Column) -> Column:
    """Parse a payload into a struct, or return null if any part of it is invalid."""
    return parse_object(payload, PAYLOAD_SCHEMA)


def parse_numeric_id(id_text: Column, payload: Column) -> Column:
    """Parse a payload id sent as a 64-bit integer or a string of digits; return null otherwise.

    A sign is only valid in a JSON number, so the rare signed id is checked against the raw payload.
    """
    return when(
        id_text.rlike(r"\A[+-]"), parse_object(payload, "id: bigint")["id"]
    ).otherwise(parse_integer(id_text))


def recover_payload(payload: Column) -> Column:
    """Recover the fields of a payload with unescaped backslashes; null if otherwise malformed."""
    tweet_id, hashtags, text, timestamp = (
        regexp_extract(payload, _UNESCAPED_PAYLOAD_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    return when(
        payload.rlike(_UNESCAPED_PAYLOAD_PATTERN),
        struct(
            tweet_id.try_cast("bigint").alias("id"),
            regexp_extract_all(hashtags, lit('"([^"]*)"'), 1).alias("hashtags"),
            replace(text, lit('\\"'), lit('"')).alias("text"),
            timestamp.try_cast("bigint").alias("timestamp_ms"),
        ),
    )
