"""Tests for matching retweets to their originals. All tweets and handles are synthetic."""

from tagtide.operators.cascades import build_retweet_cascades
from tests.support import to_dataframe, collect_sorted_rows, make_tweet


def test_retweets_resolve_to_earliest_matching_tweet(spark):
    full_text = "\U0001f600" + "ab" * 100
    truncated_132 = full_text[:132] + "…"
    truncated_128 = full_text[:128] + "…"
    ellipsis_only = "…"
    tweets = [
        make_tweet(5, "hi\nall", id=-18),
        make_tweet(5, "hi\nall", id=-19),
        make_tweet(9, "RT @a: hi\nall", id=-17),
        make_tweet(7, "RT @a: hi\nall", id=-16),
        make_tweet(8, "RT @a: sent again", id=-16),
        make_tweet(1, None, id=-15),
        make_tweet(2, "RT @a: hi\nall", id=-15),
        make_tweet(6, "RT @b: RT @a: hi\nall"),
        make_tweet(6, "RT @b: "),
        make_tweet(3, "RT @é: no handle", id=-1),
        make_tweet(20, full_text, id=-2),
        make_tweet(10, full_text[:128], id=-3),
        make_tweet(30, f"RT @c: {truncated_132}"),
        make_tweet(31, f"RT @c_123: {truncated_128}"),
        make_tweet(32, f"RT @d: {truncated_128}"),
        make_tweet(33, f"RT @{'e' * 133}: {ellipsis_only}"),
    ]
    assert collect_sorted_rows(
        build_retweet_cascades(to_dataframe(spark, "tweets", tweets))
    ) == [
        ("a", "hi\nall", 2, 7, 9, -19),
        ("b", "", 1, 6, 6, None),
        ("b", "RT @a: hi\nall", 1, 6, 6, None),
        ("c", truncated_132, 1, 30, 30, -2),
        ("c_123", truncated_128, 1, 31, 31, -3),
        ("d", truncated_128, 1, 32, 32, None),
        ("e" * 133, ellipsis_only, 1, 33, 33, -1),
    ]


def test_empty_input_produces_no_cascades(spark):
    assert build_retweet_cascades(to_dataframe(spark, "tweets", [])).isEmpty()
