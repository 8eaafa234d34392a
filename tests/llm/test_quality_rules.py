import random
from collections import Counter
from functools import reduce
from itertools import compress

from pyspark.sql.functions import lit

from tagtide.llm import queries
from tagtide.llm.quality_rules import (
    BASIC,
    PROSE_ONLY,
    RULES,
    STANDARD,
    Policy,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
    filter_by_policy,
    passes_policy,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_on_ascii_whitespace,
    assert_no_python_udfs,
    collect_sorted_by_id,
    create_text_df,
    numbered,
    prose,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Deliberately corrupted texts, each paired with a rule it must fail.
LOW_QUALITY_CASES = [
    ("too_short", prose(1, 19)),
    ("repeated_passages", prose(2, 40) + " " + prose(2, 40)),
    ("symbol_noise", prose(3).replace(" ", " | ")),
    ("shouting", prose(4).upper()),
    ("stuttering", " ".join(f"{word} {word}" for word in prose(5).split())),
    ("repeated_lines", "\nMenu.\n".join(prose(6).split(". ")) + "\nMenu." * 20),
    ("odd_word_length", " ".join(prose(7))),
    ("digit_heavy", " ".join(map(str, range(1000, 1050))) + "."),
    ("unfinished_lines", prose(8).replace(".", "")),
]


def plain_measures(text):
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "b ", "\n", "#\r\n", "😀 "]
    texts = ["".join(rng.choices(parts, k=n)) for n in range(150)]
    texts += [*EDGE_CASE_TEXTS, "x " * 8, "x " * 9]
    ledger = build_ledger(numbered(spark, texts).withColumn("n_words", lit("old")))
    assert_no_python_udfs(ledger)
    actual = [
        tuple(row[name] for name in BASE_METRICS)
        for row in collect_sorted_by_id(ledger)
    ]
    assert actual == list(map(plain_measures, texts))


def test_each_rule_sets_its_failure_bit_and_policies_differ(spark):
    ledger = build_ledger(
        numbered(spark, [text for _, text in LOW_QUALITY_CASES] + [prose(9)])
    )
    rule_masks = {rule.name: 1 << rule.bit for rule in RULES}
    *low_quality_rows, clean_row = collect_sorted_by_id(ledger)
    assert clean_row.failure_bits == 0
    assert all(
        row.failure_bits & rule_masks[name]
        for row, (name, _) in zip(low_quality_rows, LOW_QUALITY_CASES)
    )
    kept_counts = [
        apply_policy(ledger, p).filter("kept").count() for p in (STANDARD, PROSE_ONLY)
    ]
    assert kept_counts == [3, 1] and ledger.filter(passes_policy(BASIC)).count() > 3


def test_ablations_match_toggling_each_rule(spark):
    ledger = build_ledger(
        numbered(spark, [text for _, text in LOW_QUALITY_CASES] * 2 + [prose(9), None])
    )
    failure_masks, word_counts = zip(
        *ledger.select("failure_bits", "n_words").collect()
    )

    def count_passing(rule_names):
        return sum(
            not bits & Policy(0, tuple(rule_names)).mask() for bits in failure_masks
        )

    rows = compute_rule_ablations(ledger, STANDARD).collect()
    assert len(rows) == len(RULES)
    for row in rows:
        assert row.n_failed == len(failure_masks) - count_passing([row.rule])
        assert row.n_kept_toggled == count_passing(set(STANDARD.rules) ^ {row.rule})
        assert row.n_decisive == abs(row.n_kept_toggled - count_passing(STANDARD.rules))
        rule_mask, policy_mask = Policy(0, (row.rule,)).mask(), STANDARD.mask()
        outcome_changed = [
            bool(bits & policy_mask) != bool(bits & (policy_mask ^ rule_mask))
            for bits in failure_masks
        ]
        assert row.decisive_words == sum(compress(word_counts, outcome_changed))
        rule_failures = [bits for bits in failure_masks if bits & rule_mask]
        assert row.fails_with_bits == (
            reduce(int.__and__, rule_failures) if rule_failures else None
        )
    assert compute_rule_ablations(ledger.limit(0), STANDARD).collect() == []


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs = create_text_df(
        spark, [(1, prose(1)), (1, prose(1)), (None, prose(2)), (2, None), (3, "")]
    )
    docs = docs.withColumns({"n_words": lit("mine"), "row": lit(0), "a.b": lit(1)})
    filtered_df = filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.n_words) for row in collect_sorted_by_id(filtered_df)] == [
        (n, "mine") for n in (1, 1, None)
    ]
    assert filter_by_policy(create_text_df(spark, [])).collect() == []


def test_ledger_matches_reference_metrics_and_labels_on_sample_dataset(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    docs = collect_sorted_by_id(queries.read_table(spark, data_dir, "documents"))
    labels = dict(
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    for doc, row in zip(
        docs, collect_sorted_by_id(queries.quality_ledger(spark, data_dir)), strict=True
    ):
        n_words, *_, n_repeat_words = metrics = plain_measures(doc.text)
        assert row[1:7] == (
            *metrics,
            n_words < 20 or 100 * n_repeat_words > 30 * n_words,
        )
        if doc.doc_id in labels:
            assert row.kept == (labels[doc.doc_id] == 1 and not row.base_failed)
