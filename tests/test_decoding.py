"""Tests for the decoders. All malformed lines and payloads in this file are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagtide.functions.access_logs import LOG_FIELDS
from tagtide.operators import decoding
from tagtide.operators.tweets import to_relay_messages
from tests.support import to_dataframe, lines, record, make_tweet

PAYLOAD_COLUMNS = ("id", "hashtags", "text", "timestamp_ms")
LOG_LINE = (
    '10.0.0.1 - ann [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.1" 200 - "-" "curl/8"'
)


def decode_values(spark, decoder, values, *columns):
    records = [
        record(value, record_offset=offset) for offset, value in enumerate(values)
    ]
    decoded_df = decoder(to_dataframe(spark, "topic_records", records)).select(
        "record_offset", *columns
    )
    return {values[row[0]]: tuple(row[1:]) for row in decoded_df.collect()}


def decode_lines(spark, decoder, raw_lines, *columns):
    decoded_df = decoder(to_dataframe(spark, "feed_lines", lines(*raw_lines))).select(
        "line", *columns
    )
    return {row[0]: tuple(row[1:]) for row in decoded_df.collect()}


def test_valid_payloads_are_decoded_regardless_of_formatting(spark):
    expected = {
        '{"id":9007199254740993,"hashtags":["a"],"text":"x","timestamp":5}': (
            *("9007199254740993", ["a"], "x", 5),
        ),
        ' { "via": {}, "text": "\\u00e9\\n", "id": "7" }\n': ("7", None, "é\n", None),
        '{"hashtags":["a",null,1,true],"text":2,"timestamp":null}': (
            *(None, ["a", None, "1", "true"], "2", None),
        ),
        "{}": (None, None, None, None),
    }
    actual = decode_values(
        spark, decoding.decode_payloads, list(expected), "is_valid", *PAYLOAD_COLUMNS
    )
    assert actual == {value: (True, *fields) for value, fields in expected.items()}


def test_invalid_payloads_decode_to_all_null_fields(spark):
    values = [
        *(None, "", "ping", "null", "5", '[{"id":1}]', b"\xff\xfe"),
        *(
            '{"id":1',
            '{"id":1}}',
            '{"id":1} x',
            '{"id":1}{"id":2}',
            '{"id":1},{"id":2}',
        ),
        *(
            "{'id':1}",
            '{"id":NaN}',
            '{"id":1,}',
            '{"id":1,"text":"\\m/"}',
            '{"text":"a\tb"}',
        ),
        *(
            '{"id":1,"hashtags":"a"}',
            '{"id":1,"timestamp":"5"}',
            '{"id":1,"timestamp":1.5}',
        ),
        *('{"id":1,"timestamp":9223372036854775808}', '{"id":1}],"seal":0}'),
    ]
    actual = decode_values(
        spark, decoding.decode_payloads, values, "is_valid", *PAYLOAD_COLUMNS
    )
    assert actual == dict.fromkeys(values, (False, None, None, None, None))


def test_tweet_id_must_be_integer_or_digit_string(spark):
    expected = {'{"id":7}': (7,), '{"id":"007"}': (7,), '{"id":-7}': (-7,)}
    invalid = [
        '{"id":"-7"}',
        '{"id":"+7"}',
        '{"id":7.0}',
        '{"id":"t7"}',
        '{"id":1e3}',
        "{}",
    ]
    values = [*expected, *invalid, '{"id":9223372036854775808}']
    assert decode_values(spark, decoding.topic_tweets, values, "id") == expected


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.text(), st.lists(st.text(), max_size=3)), min_size=30, max_size=60
    )
)
def test_arbitrary_text_round_trips_through_json(spark, samples):
    tweets = [
        make_tweet(1000, text, tags, id=index)
        for index, (text, tags) in enumerate(samples)
    ]
    messages_df = to_relay_messages(to_dataframe(spark, "tweets", tweets))
    records_df = messages_df.withColumn(
        "record_value", messages_df.message_value.cast("binary")
    )
    trim_chars = "".join(map(chr, range(0x21)))
    for row in decoding.decode_payloads(records_df).collect():
        text, tags = samples[row.message_id]
        parts = f"<{text}>".split("\n")
        cleaned = "".join(
            c for part in parts for c in part.strip(trim_chars) if c >= " "
        )[1:-1]
        assert (row.id, row.hashtags, row.text) == (str(row.message_id), tags, cleaned)
        assert json.loads(row.message_value)["text"] == cleaned


def test_relayed_payloads_are_compact_and_do_not_escape_non_ascii(spark):
    tweets = [
        make_tweet(2000, 'é "q" \\ \n\U0001f600', None, id=1),
        make_tweet(0, None),
    ]
    (message,) = to_relay_messages(to_dataframe(spark, "tweets", tweets)).collect()
    assert message.message_key == "2000"
    assert message.message_value == (
        '{"id":1,"hashtags":[],"text":"é \\"q\\" \\\\\U0001f600","timestamp":2000}'
    )


def test_only_payloads_with_unescaped_backslashes_are_recovered(spark):
    unrecoverable_row = (False, None, None, None, None)
    expected = {
        r'{"id":1,"hashtags":["a,b",""],"text":"\m/ \"q\" \\"","timestamp":5}': (
            *(True, 1, ["a,b", ""], r'\m/ "q" \"', 5),
        ),
        '{"id":2,"hashtags":[],"text":"ends in \\","timestamp":6}': (
            True,
            2,
            [],
            "ends in \\",
            6,
        ),
        r'{"id": 3,"hashtags":[],"text":"\m/","timestamp":7}': unrecoverable_row,
        '{"id":4,"hashtags":[],"text":"cut': unrecoverable_row,
        "": unrecoverable_row,
        None: unrecoverable_row,
    }
    valid_json = ['{"id":5,"timestamp":"mistyped"}', "12", "null"]
    values = [*expected, *valid_json]
    assert (
        decode_values(
            spark, decoding.recover_payloads, values, "is_valid", *PAYLOAD_COLUMNS
        )
        == expected
    )


def test_feed_lines_require_valid_id_timestamp_and_entities(spark):
    created_at = '"created_at":"1970-01-01T00:00:07Z"'
    valid = {
        f'{{"id":1,{created_at},"text":"a\\nb","lang":5,"delete":0}}': (
            1,
            "a\nb",
            "5",
            7000,
            [],
        ),
        f'{{"id":2,{created_at},"hashtag_entities":[{{"text":"t"}},{{}}]}}': (
            2,
            None,
            None,
            7000,
            ["t"],
        ),
    }
    invalid = [
        *(
            "",
            '{"limit":{"missed":3}}',
            '{"delete":{"id":1}}',
            '{"id":1}',
            f"{{{created_at}}}",
        ),
        *(
            f'{{"id":"1",{created_at}}}',
            f'{{"id":1,{created_at}',
            f'{{"id":1,{created_at},"hashtag_entities":[null]}}',
        ),
        f'{{"id":1,{created_at},"hashtag_entities":"none"}}',
        '{"id":1,"created_at":"2023-02-29T00:00:00Z"}',
        '{"id":1,"created_at":"2024-01-01T24:00:00Z"}',
        '{"id":1,"created_at":"2024-01-01T00:00:00+01"}',
    ]
    columns = ("is_valid", "id", "text", "lang", "created_ms", "hashtags")
    assert decode_lines(
        spark, decoding.decode_feed_lines, [*valid, *invalid], *columns
    ) == {
        **{line: (True, *fields) for line, fields in valid.items()},
        **dict.fromkeys(invalid, (False, *[None] * 5)),
    }


def test_csv_lines_are_split_on_every_comma(spark):
    valid = {
        "1,hi,5": (1, "hi", 5),
        "+1,,5,x,y": (1, "", 5),
        '-2, "a" ,07': (-2, ' "a" ', 7),
    }
    invalid = [
        "",
        "id,text,timestamp",
        "1,hi",
        "1,a,b,5",
        " 1,hi,5",
        "1.0,hi,5",
        f"{2**63},hi,5",
    ]
    columns = ("is_valid", "id", "text", "timestamp_ms")
    assert decode_lines(
        spark, decoding.decode_csv_lines, [*valid, *invalid], *columns
    ) == {
        **{line: (True, *fields) for line, fields in valid.items()},
        **dict.fromkeys(invalid, (False, None, None, None)),
    }


def test_log_lines_must_fully_match_pattern(spark):
    common_fields = (
        "-",
        "ann",
        "[01/Jan/2024:00:00:07 +0000]",
        "GET /a HTTP/1.1",
        "200",
        "-",
        "-",
    )
    valid = {
        LOG_LINE: ("10.0.0.1", *common_fields, "curl/8"),
        LOG_LINE.replace("10.0.0.1", "999.0.0.1"): (
            "999.0.0.1",
            *common_fields,
            "curl/8",
        ),
        LOG_LINE.replace("10.0.0.1", ""): (None, *common_fields, "curl/8"),
        LOG_LINE.replace("curl/8", ""): ("10.0.0.1", *common_fields, ""),
        LOG_LINE.replace("curl/8", '$1 \\" "x'): (
            "10.0.0.1",
            *common_fields,
            '$1 \\" "x',
        ),
    }
    invalid = [
        *(
            "",
            LOG_LINE + " ",
            LOG_LINE + "\n",
            LOG_LINE[:-1],
            LOG_LINE.rsplit(" ", 1)[0],
        ),
        LOG_LINE.replace("10.0.0.1", "web.example"),
        "a\n" * 8 + '"',
    ]
    columns = ("is_valid", *LOG_FIELDS)
    assert decode_lines(
        spark, decoding.decode_log_lines, [*valid, *invalid], *columns
    ) == {
        **{line: (True, *fields) for line, fields in valid.items()},
        **dict.fromkeys(invalid, (False, *[None] * 9)),
    }


def test_log_requests_parse_valid_timestamp_path_and_size(spark):
    raw_lines = [
        LOG_LINE.replace("00:00:07 +0000", "01:30:07 +0130").replace("/a", "/A?q=1"),
        LOG_LINE.replace("GET /a HTTP/1.1", "-").replace("200 -", "404 12"),
        LOG_LINE.replace("01/Jan", "31/Feb"),
        LOG_LINE.replace("2024", "2O24"),
    ]
    requests_df = decoding.parse_log_requests(
        to_dataframe(spark, "access_log_lines", lines(*raw_lines))
    )
    assert [tuple(row) for row in requests_df.collect()] == [
        (1704067207000, "10.0.0.1", "/A", "200", 0),
        (1704067207000, "10.0.0.1", None, "404", 12),
    ]
