"""Tests for JSON field type inference. All payloads, valid and malformed, are synthetic."""

from collections import defaultdict

from tagtide.operators.topic_health import extract_payload_fields
from tests.support import to_dataframe, record

ABSENT_FIELDS = dict.fromkeys(("id", "hashtags", "text", "timestamp"), "absent")
VALID_PAYLOADS = {
    "{}": {},
    ' {"id": 1, "ID": "1", "": null} ': {"id": "integer", "ID": "string", "": "null"},
    '{"id": 1, "\\u0069d": [1], "a": {"b": 1, "b": 2}}': {"id": "array", "a": "object"},
    '{"a": true, "b": "true", "c": "", "d": "[\\"]"}': {
        "a": "boolean",
        **dict.fromkeys("bcd", "string"),
    },
    '{"a": 1.0, "b": 1e2, "c": 9223372036854775808, "d": 1e999}': dict.fromkeys(
        "abcd", "number"
    ),
    '{"a": -9223372036854775808, "b": -0}': dict.fromkeys("ab", "integer"),
    '{"text": "%s"}' % ('\\"\\\\' * 50_000): {"text": "string"},
    b'{"\xff": 0}': {"�": "integer"},
}
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "1",
    '""',
    "[{}]",
    "{} x",
    "{},{}",
    "{'a': 1}",
    '{"a": NaN}',
]
INVALID_PAYLOADS += [
    '{"a": 01}',
    '{"a": 1,}',
    '{"a": "\\x"}',
    '{"a": "\n"}',
    '{"a": "' + '\\"' * 50_000,
]


def test_infers_field_types_and_reports_malformed_records_once(spark):
    payloads = [*VALID_PAYLOADS, *INVALID_PAYLOADS]
    records = [record(payload, ms) for ms, payload in enumerate(payloads)]
    fields_by_payload = defaultdict(list)
    for field, field_type, ms in extract_payload_fields(
        to_dataframe(spark, "topic_records", records)
    ).collect():
        fields_by_payload[payloads[ms]].append((field, field_type))
    for payload, expected_types in VALID_PAYLOADS.items():
        assert sorted(fields_by_payload[payload]) == sorted(
            (ABSENT_FIELDS | expected_types).items()
        )
    for payload in INVALID_PAYLOADS:
        assert fields_by_payload[payload] == [(None, "unreadable")]
