"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value that passes its format's validation is replaced by another valid value of that format,
chosen by a keyed permutation. The mapping is collision-free and deterministic across documents and
runs, so it preserves referential integrity without a lookup table or a shuffle. Anyone with the
secret can reverse it.
"""

import math
import re
import string
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from heapq import merge

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tagtide.llm.batches import with_computed_columns
from tagtide.llm.feistel import move

# Applies the keyed permutation or its inverse. Called with (value, size, domain=...).
Permutation = Callable[..., int]
# (start offset, index into FORMATS, end offset)
Match = tuple[int, int, int]

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH_PATTERN = "|".join(_MONTHS)
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, digits: str) -> str:
    """Replace the digits in `value` with `digits`, in order, preserving all other characters."""
    replacements = iter(digits)
    return re.sub(r"\d", lambda _: next(replacements), value)


def _permute_digits(digits: str, permute: Permutation, domain: str) -> str:
    return f"{permute(int(digits), 10 ** len(digits), domain=domain):0{len(digits)}}"


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymise_card(value: str, permute: Permutation) -> str | None:
    """Pseudonymise a Luhn-valid card number, preserving its first digit (the card network)."""
    digits = _extract_digits(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_digits(digits[1:-1], permute, "card")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(iban: str) -> str:
    rotated = iban[4:].replace(" ", "") + iban[:2] + "00"
    return f"{98 - int(''.join(str(int(char, 36)) for char in rotated)) % 97:02}"


def _pseudonymise_iban(value: str, permute: Permutation) -> str | None:
    """Permute the digits and recompute the check digits, keeping the country code and letters."""
    digits = _extract_digits(value[4:])
    if not digits or _iban_check_digits(value) != value[2:4]:
        return None
    iban = value[:4] + _replace_digits(
        value[4:], _permute_digits(digits, permute, "iban")
    )
    return iban[:2] + _iban_check_digits(iban) + iban[4:]


def _pseudonymise_ssn(value: str, permute: Permutation) -> str | None:
    def is_valid(digits: str) -> bool:
        area = int(digits[:3])
        group = int(digits[3:5])
        serial = int(digits[5:])
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    if not is_valid(digits := _extract_digits(value)):
        return None
    while not is_valid(digits := _permute_digits(digits, permute, "ssn")):
        pass
    return _replace_digits(value, digits)


def _pseudonymise_phone(value: str, permute: Permutation) -> str | None:
    """Permute the last ten digits, so a number maps consistently with or without a country code."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(len(digits) - 10, value.startswith("+"))
    return _replace_digits(
        value,
        digits[:prefix_len] + _permute_digits(digits[prefix_len:], permute, "phone"),
    )


def _pseudonymise_ip_address(value: str, permute: Permutation) -> str | None:
    octets = [int(part) for part in value.split(".")]
    if max(octets) > 255:
        return None
    permuted = permute(int.from_bytes(bytes(octets), "big"), 2**32, domain="ip")
    return ".".join(map(str, permuted.to_bytes(4, "big")))


def _pseudonymise_date(layout: str, value: str, permute: Permutation) -> str | None:
    """Map a valid date from 1900 to 2099 to another, consistently across layouts.

    Days 1-12 and days 13-31 are permuted separately. A slash-separated date that only parses as
    day-first therefore stays day-first, and cannot collide with one parsed as month-first.
    """
    field_names = re.findall(r"{(\w)", layout)
    parts = dict(zip(field_names, re.findall(r"\w+", value), strict=True))
    month = _MONTHS.index(parts["n"]) + 1 if "n" in parts else int(parts["m"])
    try:
        original = date(int(parts["y"]), month, int(parts["d"]))
    except ValueError:
        return None
    day_offset = original.toordinal() - _FIRST_DAY
    n_days = _LAST_DAY - _FIRST_DAY + 1
    if not 0 <= day_offset < n_days:
        return None
    while True:
        day_offset = permute(day_offset, n_days, domain="date")
        candidate = date.fromordinal(_FIRST_DAY + day_offset)
        if (candidate.day > 12) == (original.day > 12):
            return layout.format(
                y=candidate.year,
                m=candidate.month,
                n=_MONTHS[candidate.month - 1],
                d=candidate.day,
            )


def _pseudonymise_email(value: str, permute: Permutation) -> str:
    """Map ASCII letters to letters and digits to digits, keeping case, punctuation and the TLD."""
    chars = list(value)
    char_alphabets = [
        (position, string.digits if char.isdigit() else string.ascii_lowercase)
        for position, char in enumerate(value[: value.rindex(".")])
        if char.isascii() and char.isalnum()
    ]
    encoded = 0
    for position, alphabet in char_alphabets:
        encoded = encoded * len(alphabet) + alphabet.index(value[position].lower())
    encoded = permute(
        encoded,
        math.prod(len(alphabet) for _, alphabet in char_alphabets),
        domain="email",
    )
    for position, alphabet in reversed(char_alphabets):
        encoded, index = divmod(encoded, len(alphabet))
        chars[position] = (
            alphabet[index].upper() if value[position].isupper() else alphabet[index]
        )
    return "".join(chars)


def _add_number_boundaries(
    pattern: str, separators: str = ".", allowed_suffix: str = "(?!)"
) -> str:
    """Prevent `pattern` from matching inside a word or a longer number joined by `separators`.

    `allowed_suffix` may directly follow the match.
    """
    end_boundary = rf"(?={allowed_suffix}|(?![A-Za-z0-9]|[{separators}]\d))"
    return rf"(?<![A-Za-z0-9])(?<!\d[{separators}](?=\d))(?:{pattern}){end_boundary}"


_CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
_NATIONAL_PHONE_PATTERN = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
_PHONE_PATTERN = (
    rf"(?:\+?1[ .-]?)?{_NATIONAL_PHONE_PATTERN}|\+1 ?\d{{3}} \d{{3}} \d{{4}}"
    r"|\+[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,12}(?:[ .-]\d{2,8}(?![\d.]\d)){0,5}"
)

# (kind, pattern, replacement function). At each offset, the first format with a valid match is used.
FORMATS: tuple[tuple[str, str, Callable[[str, Permutation], str | None]], ...] = (
    (
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    (
        "iban",
        _add_number_boundaries(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?"),
        _pseudonymise_iban,
    ),
    ("card", _add_number_boundaries(_CARD_PATTERN), _pseudonymise_card),
    (
        "ip",
        _add_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymise_ip_address,
    ),
    ("ssn", _add_number_boundaries(r"\d{3}-\d\d-\d{4}", "-"), _pseudonymise_ssn),
    (
        "date",
        _add_number_boundaries(r"\d{4}-\d\d-\d\d", "-", r"T\d"),
        partial(_pseudonymise_date, "{y}-{m:02}-{d:02}"),
    ),
    (
        "date",
        _add_number_boundaries(r"\d\d\.\d\d\.\d{4}"),
        partial(_pseudonymise_date, "{d:02}.{m:02}.{y}"),
    ),
    (
        "date",
        _add_number_boundaries(r"\d\d?/\d\d?/\d{4}", "/"),
        partial(_pseudonymise_date, "{m:02}/{d:02}/{y}"),
    ),
    (
        "date",
        _add_number_boundaries(r"\d\d?/\d\d?/\d{4}", "/"),
        partial(_pseudonymise_date, "{d:02}/{m:02}/{y}"),
    ),
    (
        "date",
        _add_number_boundaries(rf"\d\d? (?:{_MONTH_PATTERN}) \d{{4}}"),
        partial(_pseudonymise_date, "{d} {n} {y}"),
    ),
    (
        "date",
        _add_number_boundaries(rf"(?:{_MONTH_PATTERN}) \d\d?, \d{{4}}"),
        partial(_pseudonymise_date, "{n} {d}, {y}"),
    ),
    ("phone", _add_number_boundaries(_PHONE_PATTERN, ".-"), _pseudonymise_phone),
)
# Numeric formats match ASCII digits only, while email addresses may use any Unicode script.
_PATTERNS = [
    re.compile(pattern, re.A if kind != "email" else 0) for kind, pattern, _ in FORMATS
]
_PREFILTER_PATTERN = re.compile(r"[0-9@]")
_MAX_PREFIX_LENGTH = 64


def pseudonymise(docs: DataFrame, secret: bytes, text_col: str = "text") -> DataFrame:
    """Pseudonymise PII in `text_col`, and add `pii_spans` with each value's kind, start and end.

    Kinds are defined in FORMATS. Spans are code point offsets into the new text, end exclusive.
    Values that fail validation (a wrong check digit, February 30) are left unchanged, but do not
    prevent matching a valid value that starts later or ends earlier. If valid values overlap, the
    first is used. A slash-separated date is parsed as month-first if valid, otherwise as day-first.
    Null text stays null, and null or empty text has no spans. Time and memory are linear in the
    text length.
    """
    return _rewrite_documents(docs, secret, text_col, steps=1, known=lit(None))


def restore(docs: DataFrame, secret: bytes, text_col: str = "text") -> DataFrame:
    """Reverse `pseudonymise`. Dates and IP addresses are restored with canonical zero padding.

    Without the `pii_spans` column, pseudonyms are detected again. This gives incorrect results
    when a pseudonym happens to form a valid value with adjacent digits.
    """
    known = col("pii_spans") if "pii_spans" in docs.columns else lit(None)
    return _rewrite_documents(docs, secret, text_col, steps=-1, known=known)


def _rewrite_documents(
    docs: DataFrame, secret: bytes, text_col: str, steps: int, known: Column
) -> DataFrame:
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")
    permute = partial(move, secret=secret, steps=steps)

    def rewrite_batch(batch: pa.StructArray) -> dict:
        raw_texts = batch.field("text").to_pylist()
        spans: list[list] = [[] for _ in raw_texts]
        for row, (raw_text, known_spans) in enumerate(
            zip(raw_texts, batch.field("known").to_pylist())
        ):
            if raw_text and len(raw_text.translate(None, b"0123456789@")) < len(
                raw_text
            ):
                text = raw_text.decode(errors="surrogateescape")
                matches = (
                    _find_matches(text)
                    if known_spans is None
                    else _find_matches_at_spans(text, known_spans)
                )
                new_text, spans[row] = _rewrite_text(text, matches, permute)
                raw_texts[row] = new_text.encode(errors="surrogateescape")
        return {text_col: raw_texts, "pii_spans": spans}

    schema = f"`{text_col}` binary, pii_spans {_SPANS_TYPE}"
    rewritten = with_computed_columns(
        docs, text_col, schema, rewrite_batch, known=known.cast(_SPANS_TYPE)
    )
    return rewritten.withColumn(text_col, col(text_col).cast("string"))


def _rewrite_text(
    text: str, matches: Iterator[Match], permute: Permutation
) -> tuple[str, list[tuple]]:
    parts, spans, last_end, shift = [], [], 0, 0
    for start, format_index, end in matches:
        kind, _, replace = FORMATS[format_index]
        if (
            start >= last_end
            and (pseudonym := replace(text[start:end], permute)) is not None
        ):
            parts += [text[last_end:start], pseudonym]
            spans.append((kind, start + shift, start + shift + len(pseudonym)))
            last_end = end
            shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[last_end:]]), spans


def _find_matches(text: str) -> Iterator[Match]:
    """Yield all matches, including overlaps, ordered by start, then format, then longest first.

    Every format contains a digit or `@`, so only lines containing one are searched.
    """
    position = 0
    while anchor := _PREFILTER_PATTERN.search(text, position):
        search_start = max(position, anchor.start() - _MAX_PREFIX_LENGTH)
        line_end = text.find("\n", anchor.end())
        position = len(text) if line_end < 0 else line_end
        yield from merge(
            *(
                _find_format_matches(i, text, search_start, position)
                for i in range(len(FORMATS))
            )
        )


def _find_format_matches(
    format_index: int, text: str, search_start: int, search_end: int
) -> Iterator[Match]:
    pattern = _PATTERNS[format_index]
    while match := pattern.search(text, search_start, search_end):
        start, end = match.span()
        while end > start:
            if pattern.fullmatch(text, start, end):
                yield start, format_index, end
            end = text.rfind(" ", start, end)
        search_start = start + 1


def _find_matches_at_spans(text: str, spans: list[dict]) -> Iterator[Match]:
    for span in spans:
        value = text[span["start"] : span["end"]]
        for format_index, (kind, *_) in enumerate(FORMATS):
            if kind == span["kind"] and _PATTERNS[format_index].fullmatch(value):
                yield span["start"], format_index, span["end"]
