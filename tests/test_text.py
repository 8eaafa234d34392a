import pytest
from pyspark.sql.functions import col

from tagtide.functions import text
from tagtide.operators.tweets import filter_by_language, filter_tagged_by_language
from tagtide.operators.words import preview_word_counts, count_words
from tests.support import (
    to_dataframe,
    make_dataframe,
    lines,
    collect_sorted_rows,
    make_tweet,
)

CASES = {
    text.split_at_spaces: {
        "a  b ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        "  ": [],
        "a\tb\nc\u00a0d": ["a\tb\nc\u00a0d"],
        None: None,
    },
    text.lowercase_words: {" İ  ΟΔΟΣ ẞ, ": ["i\u0307", "οδος", "ß,"], "": []},
    text.token_hashtags: {
        "#A #a #a! # x#y z\n#b ## \U0001f600#c": ["#A", "#a", "#a!", "#", "##"],
        "#a\n#b \uff03c": ["#a\n#b"],
        "none": [],
        None: [],
    },
    text.plain_words: {
        "Hi, hi @Bo_1: x#y\nz \uff03t https://a.example/b é!": ["hi", "@bo_1", "é"]
    },
    text.utf16_length: {
        "a\U0001f600": 3,
        "é": 1,
        "e\u0301": 2,
        "": 0,
        " ": 1,
        None: None,
    },
    text.single_line: {
        "a \n b": "ab",
        " a\tb ": " ab ",
        "a\r\n\nb": "ab",
        "a \r b \x00": "a  b ",
        " \t\n": "",
        "a\u2028b\x7f": "a\u2028b\x7f",
    },
    text.escape_line_breaks: {"a\r\nb\\n": "a\\r\\nb\\\\n"},
    text.parse_integer: {
        "+007": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        " 1": None,
        "1\n": None,
        "1.0": None,
        "\u0661": None,
        "": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = CASES[function]
    result_df = make_dataframe(spark, given=list(cases)).select(
        "given", function(col("given"))
    )
    assert dict(map(tuple, result_df.collect())) == cases


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The malformed byte sequences are synthetic.
    data = [
        b"\xff\x01ok\xfe",
        b"a\xd0",
        b"\xf0\x9f\x91a",
        b"\xed\xa0\x80",
        "é".encode(),
        b"",
    ]
    decoded_df = make_dataframe(spark, data=data).select(text.decode_utf8(col("data")))
    assert [row[0] for row in decoded_df.collect()] == [
        d.decode("utf-8", "replace") for d in data
    ]


def test_entity_hashtags_preserve_order_and_duplicates_and_are_never_null(spark):
    tweets = [make_tweet(0, tags=tags) for tags in (["b", None, "a", "b"], [], None)]
    tags_df = to_dataframe(spark, "tweets", tweets).select(
        text.extract_entity_hashtags(col("hashtag_entities"))
    )
    assert [row[0] for row in tags_df.collect()] == [["b", "a", "b"], [], []]


def test_language_filter_requires_exact_match(spark):
    codes = ["en", "EN", "en-gb", "", None]
    tweets_df = to_dataframe(
        spark, "tweets", [make_tweet(0, lang=code) for code in codes]
    )
    assert collect_sorted_rows(filter_by_language(tweets_df, "en"), "lang") == [("en",)]
    assert filter_by_language(tweets_df, None).count() == 4


def test_tweet_with_null_entity_text_counts_as_tagged(spark):
    tweets = [
        make_tweet(0, "null tag", [None]),
        make_tweet(0, "no tags", []),
        make_tweet(0, "no list", None),
    ]
    assert collect_sorted_rows(
        filter_tagged_by_language(to_dataframe(spark, "tweets", tweets)), "text"
    ) == [("null tag",)]


def test_word_count_lowercases_and_keeps_punctuation_and_empty_tokens(spark):
    counts_df = count_words(
        to_dataframe(spark, "book_lines", lines("The the THE, x ", "", "   ", " x"))
    )
    assert collect_sorted_rows(counts_df) == [
        ("", 2),
        ("the", 2),
        ("the,", 1),
        ("x", 2),
    ]
    assert collect_sorted_rows(preview_word_counts(counts_df, 2), "shown") == [
        (" 2",),
        ("the 2",),
    ]
