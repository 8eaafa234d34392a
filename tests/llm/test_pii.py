import random
import re
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tagtide.llm import queries
from tagtide.llm.feistel import move
from tagtide.llm.pii import pseudonymise, restore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_text_df,
    numbered,
)

# The secret and all personal data in these tests are synthetic.
SECRET = b"a secret made up for tests"
VALID_PII = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("ip", "192.0.2.17"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "02/29/1984"),
    ("date", "29 February 1984"),
    ("date", "February 29, 1984"),
    ("email", "Zoé.Roe7@mail.example.com"),
    ("card", "9000000000000001"),
]
INVALID_PII = "4111111111111112 DE88370400440532013000 666-45-6789 192.0.2.256 1.2.3.4.5 1983-02-29"
INVALID_PII += " 3.14159265358979323 a4111111111111111 version 2.0, 12 of 1984 @home"


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257, 1000])
def test_move_is_an_invertible_permutation_without_fixed_points(size):
    permuted = [move(value, size, SECRET, "test") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert size == 1 or all(new != old for old, new in enumerate(permuted))
    assert [move(value, size, SECRET, "test", -1) for value in permuted] == list(
        range(size)
    )


def get_pseudonyms(spark, secret=SECRET):
    docs = numbered(spark, [f"Ünï 😀 ({value}), then." for _, value in VALID_PII])
    rows = collect_sorted_by_id(pseudonymise(docs, secret))
    assert [[span.kind for span in row.pii_spans] for row in rows] == [
        [kind] for kind, _ in VALID_PII
    ]
    return [row.text[row.pii_spans[0].start : row.pii_spans[0].end] for row in rows]


def test_pseudonyms_preserve_format_and_referential_integrity(spark):
    def to_format_mask(value):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))

    pseudonyms = get_pseudonyms(spark)
    for (kind, original), pseudonym, rekeyed in zip(
        VALID_PII, pseudonyms, get_pseudonyms(spark, SECRET + b"2")
    ):
        assert len({original, pseudonym, rekeyed}) == 3
        assert kind in ("ip", "date") or to_format_mask(pseudonym) == to_format_mask(
            original
        )
    assert pseudonyms[0] == pseudonyms[1].replace(" ", "")
    assert re.sub(r"\D", "", pseudonyms[6]) == "1" + pseudonyms[7].replace("-", "")
    day = date.fromisoformat(pseudonyms[10])
    assert pseudonyms[11:14] == [
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
        f"{day.day} {day:%B %Y}",
    ]


def test_restore_recovers_original_text(spark):
    texts = [" and ".join(value for _, value in VALID_PII) + ".\n" + INVALID_PII] * 2
    pseudonymised_df = pseudonymise(numbered(spark, texts), SECRET)
    first, second = collect_sorted_by_id(pseudonymised_df)
    assert first.text == second.text and len(first.pii_spans) == len(VALID_PII)
    assert [
        row.text for row in collect_sorted_by_id(restore(pseudonymised_df, SECRET))
    ] == texts


def test_detects_pii_when_adjacent_text_invalidates_a_longer_match(spark):
    cases = [
        ("in 2024 {}", "4111 1111 1111 1111"),
        ("IBAN {} BIC GEBABEBB", "BE68 5390 0754 7034"),
        ("{} EUR", "ES9121000418450200051332"),
        ("{}T10:00:00Z", "1984-02-29"),
        ("{}-31.02.1985", "29.02.1984"),
        ("{} 1234 5678", "+44 20 7946 0958"),
    ]
    docs = numbered(spark, [template.format(value) for template, value in cases])
    for (template, value), row in zip(
        cases, collect_sorted_by_id(pseudonymise(docs, SECRET)), strict=True
    ):
        ((_, start, end),) = row.pii_spans
        assert (
            row.text == template.format(row.text[start:end]) and value not in row.text
        )


def is_valid(value):
    """Return whether a string is a card number, IBAN or ISO date, using simple reference checks."""
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if re.fullmatch(r"\d{13,19}|\d{4}( \d{4}){3}", value):
        return (
            sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        ) % 10 == 0
    if re.fullmatch(r"[A-Z]{2}\d\d( ?[A-Z\d]{4}){3,7}( ?[A-Z\d]{1,3})?", value):
        rotated = (value[4:] + value[:4]).replace(" ", "")
        return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    return bool(re.fullmatch(r"(19|20)\d\d-(0[1-9]|1[0-2])-(0[1-9]|[12]\d)", value))


def test_all_valid_pii_spans_are_replaced_and_restored(spark):
    rng = random.Random(0)
    parts = [value for kind, value in VALID_PII if kind in ("card", "iban")] + [
        "1984-02-29",
        "EUR",
    ]
    parts += [
        "BE68 5390 0754 7034",
        *(str(rng.randrange(1000, 9999)) for _ in range(20)),
    ]
    texts = [" ".join(rng.choices(parts, k=12)) for _ in range(200)]
    pseudonymised_df = pseudonymise(numbered(spark, texts), SECRET)
    for text, row in zip(texts, collect_sorted_by_id(pseudonymised_df), strict=True):
        old_words = text.split(" ")
        new_words = row.text.split(" ")
        for start, end in combinations(range(len(old_words) + 1), 2):
            assert old_words[start:end] != new_words[start:end] or not is_valid(
                " ".join(old_words[start:end])
            )
    assert [
        row.text for row in collect_sorted_by_id(restore(pseudonymised_df, SECRET))
    ] == texts


def test_day_first_and_month_first_dates_do_not_collide(spark):
    days = [date(1980, 1, 1) + timedelta(n) for n in range(14_610)]
    date_strings = sorted(
        {
            f"{day:{date_format}}"
            for day in days
            for date_format in ("%d/%m/%Y", "%m/%d/%Y")
        }
    )
    pseudonymised_df = pseudonymise(numbered(spark, date_strings), SECRET)
    assert pseudonymised_df.select("text").distinct().count() == len(date_strings)
    sample_df = pseudonymised_df.filter("doc_id % 50 = 0").drop("pii_spans")
    assert [
        row.text for row in collect_sorted_by_id(restore(sample_df, SECRET))
    ] == date_strings[::50]


def test_rejects_empty_secret(spark):
    session = spark.newSession()
    session.conf.set(queries.SECRET_CONFIG_KEY, "")
    with pytest.raises(ValueError, match="empty"):
        queries.get_pseudonym_secret(session)


def test_invalid_pii_and_edge_case_texts_are_unchanged(spark):
    texts = [INVALID_PII, *EDGE_CASE_TEXTS, "9" * 100_000, "a" * 100_000 + "@"]
    docs = numbered(spark, texts).withColumn("pii_spans", lit("old"))
    assert [row[1:] for row in collect_sorted_by_id(pseudonymise(docs, SECRET))] == [
        (t, []) for t in texts
    ]
    assert pseudonymise(create_text_df(spark, []), SECRET).collect() == []


def test_replaces_emails_phones_and_ips_in_sample_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pii_pattern = re.compile(
        r"\w+\.\d+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    before = collect_sorted_by_id(queries.read_table(spark, data_dir, "documents"))
    after = collect_sorted_by_id(queries.pseudonymised_documents(spark, data_dir))
    assert sum(row.n_replaced for row in after) > 20
    for old, new in zip(before, after, strict=True):
        assert not any(value in new.text for value in pii_pattern.findall(old.text))
        assert (old.text != new.text) == (new.n_replaced > 0)
