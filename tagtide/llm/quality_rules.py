"""Heuristic quality rules, recorded in a ledger of per-document metrics and failure bitmasks.

Scanning the text is the expensive step, so it happens once: `build_ledger` computes each document's
metrics and sets one bit for every rule it fails. A policy is a mask over those bits, so changing
the policy or running rule ablations reads only the ledger, never the corpus.

Rules are evaluated with built-in, row-level Spark expressions and need no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    col,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.llm.columns import let, null_to_empty, with_struct_fields

WINDOW_WORDS = 8
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TERMINAL_PUNCTUATION_PATTERN = r"""[.!?:…。！？]["'”’»)\]]?\s*$"""
_WINDOW_POSITIONS_TYPE = "array<struct<key: long, start: int>>"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_open_lines",
    "n_repeat_words",
    "n_stutters",
)


class Rule(NamedTuple):
    """A failure condition on the metrics. Stored ledgers depend on `bit`, so never reuse one."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbol_noise", "100 * n_symbols > 25 * n_words"),
    Rule(3, "shouting", "100 * n_capitals > 40 * word_chars"),
    Rule(4, "stuttering", "100 * n_stutters > 30 * n_words"),
    Rule(5, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(6, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(7, "digit_heavy", "100 * n_digits > 30 * word_chars"),
    Rule(8, "unfinished_lines", "100 * n_open_lines > 80 * n_lines"),
)


class Policy(NamedTuple):
    """The set of rules that reject a document. Bump the version whenever it changes."""

    version: int
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        bit_by_name = {rule.name: rule.bit for rule in rules}
        return sum(1 << bit_by_name[name] for name in set(self.rules))


BASIC = Policy(1, ("too_short", "repeated_passages"))
STANDARD = Policy(
    2,
    (
        *BASIC.rules,
        "symbol_noise",
        "shouting",
        "stuttering",
        "repeated_lines",
        "odd_word_length",
    ),
)
PROSE_ONLY = Policy(3, (*STANDARD.rules, "digit_heavy", "unfinished_lines"))


def build_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add the METRIC_COLUMNS and `failure_bits`, a bitmask of the rules that the text fails.

    Words are split on ASCII whitespace and lines on line feeds. Lines without words are ignored.

    - `word_chars`: code points in words.
    - `n_symbols`, `n_capitals`, `n_digits`: counts of `#*$%&|<>`, uppercase letters, and 0-9.
    - `n_dup_lines`: duplicates of an earlier line. `n_open_lines`: lines without end punctuation.
    - `n_repeat_words`: words in an eight-word window that occurs more than once in the text.
    - `n_stutters`: words equal to the previous word.

    All metrics are zero for a null or empty text, so it fails `too_short`. A very long text is
    processed in a single task, which holds and sorts one hash per word.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    failure_bits = lit(0).cast("long")
    for rule in rules:
        failure_bits = failure_bits.bitwiseOR(
            when(expr(rule.fails_if), 1 << rule.bit).otherwise(0)
        )
    metrics_df = with_struct_fields(
        docs, _compute_metrics(null_to_empty(text)), METRIC_COLUMNS
    )
    return metrics_df.withColumn("failure_bits", failure_bits)


def passes_policy(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Return a predicate that is true for ledger rows that pass all of the policy's rules."""
    return col("failure_bits").bitwiseAND(policy.mask(rules)) == 0


def apply_policy(
    ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `kept` and `policy_version` to a ledger."""
    return ledger.withColumns(
        {"kept": passes_policy(policy, rules), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = STANDARD, text: str = "text"
) -> DataFrame:
    """Return the rows of `docs` that pass the policy, with their columns unchanged."""
    packed = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return build_ledger(packed).filter(passes_policy(policy)).select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per rule with its impact under `policy`, from one aggregation by bitmask.

    `n_failed` counts the documents that fail the rule. Toggling the rule (removing it from the
    policy if present, adding it otherwise) changes the result for `n_decisive` documents totaling
    `decisive_words` words, and leaves `n_kept_toggled` documents passing. `fails_with_bits` is the
    bitmask of the rules that fail whenever this one does, or null if it never fails. An empty
    ledger produces no rows.
    """
    mask = policy.mask(rules)
    failure_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rule_structs = array(
        *(struct(lit(r.name), lit(1 << r.bit).cast("long")) for r in rules)
    )
    failure_bits = col("failure_bits")
    rule_bit = col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_decisive = failure_bits.bitwiseAND(rule_bit.bitwiseOR(mask)) == rule_bit

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        failure_counts.select("*", inline(rule_structs).alias("rule", "bit"))
        .groupBy("rule", (rule_bit.bitwiseAND(mask) != 0).alias("in_policy"))
        .agg(
            sum_if("n_docs", fails_rule).alias("n_failed"),
            sum_if("n_docs", is_decisive).alias("n_decisive"),
            sum_if("n_words", is_decisive).alias("decisive_words"),
            sum_if(
                "n_docs", failure_bits.bitwiseAND(rule_bit.bitwiseXOR(mask)) == 0
            ).alias("n_kept_toggled"),
            bit_and(when(fails_rule, failure_bits)).alias("fails_with_bits"),
        )
    )


def _compute_metrics(text: Column) -> Column:
    def build_metrics_struct(words: Column, lines: Column) -> Column:
        punctuated_lines = F.filter(
            lines,
            lambda line: right(rtrim(line), lit(3)).rlike(
                _TERMINAL_PUNCTUATION_PATTERN
            ),
        )
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(_hash_strings(lines))),
            "n_open_lines": size(lines) - size(punctuated_lines),
            "n_repeat_words": let(_hash_strings(words), _count_repeated_words),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(metrics[name].cast("long").alias(name) for name in METRIC_COLUMNS)
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        lambda words: let(lines, lambda lines: build_metrics_struct(words, lines)),
    )


def _hash_strings(strings: Column) -> Column:
    """Hash strings to 64 bits for comparison within one text; Spark compares longs much faster."""
    return transform(strings, lambda string: xxhash64(string))


def _count_repeated_words(word_hashes: Column) -> Column:
    """Count the words covered by repeated windows, skipping the sort if there are none."""
    window_hashes = transform(
        sequence(lit(0), size(word_hashes) - WINDOW_WORDS),
        lambda start: xxhash64(
            *(word_hashes[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )

    def count_covered(window_hashes: Column) -> Column:
        indexed_windows = transform(
            window_hashes, lambda key, start: struct(key.alias("key"), start)
        )
        starts = let(
            sort_array(indexed_windows.cast(_WINDOW_POSITIONS_TYPE)),
            _find_repeated_window_starts,
        )
        has_duplicates = size(array_distinct(window_hashes)) < size(window_hashes)
        return when(
            has_duplicates, let(sort_array(starts), _count_covered_words)
        ).otherwise(0)

    return when(
        size(word_hashes) > WINDOW_WORDS, let(window_hashes, count_covered)
    ).otherwise(0)


def _find_repeated_window_starts(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(sorted_windows, index - 1)
        next_window = get(sorted_windows, index + 1)
        return (window["key"] == prev_window["key"]) | (
            window["key"] == next_window["key"]
        )

    return F.filter(sorted_windows, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at `starts`, which must be sorted ascending."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
