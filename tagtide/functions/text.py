"""Tokenisation, hashtag extraction and length functions for short texts.

There are two kinds of hashtag. A token hashtag is a token in the text that starts with '#'; it
keeps the '#' and any punctuation. An entity hashtag comes from the feed's metadata and has no '#'.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    encode,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    shiftright,
    split,
    when,
)

# A '#' at the start of the text or after a space, and everything up to the next space.
_HASHTAG_PATTERN = r"#(?<![^ ]#)[^ ]*"
# A space-delimited token that contains an ASCII or full-width '#', or is a URL.
_HASHTAG_OR_URL_PATTERN = r"(?<![^ ])(?=[^ ]*?(?:[#\uFF03]|://))[^ ]+"
_PLAIN_WORD_PATTERN = r"@?[\p{L}\p{M}\p{N}_]+"
_CONTROL_CHAR_PATTERN = r"[\x00-\x1F]"
# A maximal run of spaces and control characters that contains a newline.
_LINE_BREAK_PATTERN = r"(?<![\x00-\x20])[\x00-\x09\x0B-\x20]*+\n[\x00-\x20]*"


def empty_string_array() -> Column:
    return array().cast("array<string>")


def split_at_spaces(text: Column) -> Column:
    """Split on single spaces, keeping leading and inner empty tokens but dropping trailing ones.

    An empty string yields one empty token; a string of only spaces yields none.
    """
    trimmed = rtrim(text)
    return when((trimmed == "") & (text != ""), empty_string_array()).otherwise(
        split(trimmed, " ")
    )


def lowercase_words(text: Column) -> Column:
    """Split on spaces into non-empty lowercase tokens, keeping punctuation."""
    return array_remove(split(lower(text), " "), "")


def plain_words(text: Column) -> Column:
    """Extract distinct lowercase words and mentions, excluding punctuation, hashtags and URLs."""
    cleaned = lower(regexp_replace(text, _HASHTAG_OR_URL_PATTERN, ""))
    return array_distinct(regexp_extract_all(cleaned, lit(_PLAIN_WORD_PATTERN), 0))


def token_hashtags(text: Column) -> Column:
    """Extract token hashtags, preserving order and duplicates. A bare '#' counts as a hashtag."""
    hashtags = regexp_extract_all(text, lit(_HASHTAG_PATTERN), 0)
    return when(text.contains("#"), hashtags).otherwise(empty_string_array())


def extract_entity_hashtags(entities: Column) -> Column:
    """Extract the text of each hashtag entity, preserving order and duplicates. Never null."""
    return coalesce(array_compact(entities["text"]), empty_string_array())


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units; most emoji count as two."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1).cast("bigint")


def single_line(text: Column) -> Column:
    """Remove line breaks, their surrounding whitespace, and control characters."""
    cleaned = regexp_replace(text, f"{_LINE_BREAK_PATTERN}|{_CONTROL_CHAR_PATTERN}", "")
    return when(text.rlike(_CONTROL_CHAR_PATTERN), cleaned).otherwise(text)


def escape_line_breaks(text: Column) -> Column:
    """Escape backslash, LF and CR to encode the text losslessly on one line."""
    for character, escape in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = replace(text, lit(character), lit(escape))
    return text


def decode_utf8(data: Column) -> Column:
    """Decode UTF-8 bytes, replacing malformed sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; return null for anything else."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
