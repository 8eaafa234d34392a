"""Secret scanning that links the parts of a credential by proximity.

Strong (high-confidence) patterns are always reported. Weak patterns, such as a username, a URL or a
random-looking string, are common in clean text and are reported only when the complementary part of
a credential appears nearby in the same paragraph. Proximity is checked with an interval join on a
text's candidates. Only built-in Spark functions are used, and only candidates are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    expr,
    floor,
    length,
    lit,
    make_valid_utf8,
    nvl2,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tagtide.llm.columns import (
    let,
    null_to_empty,
    temp_column_name,
    text_digest,
    with_struct_fields,
)
from tagtide.session import broadcast_if_small, materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BREAK = "break"
FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long, strong: boolean, linked: boolean>>"


class Detector(NamedTuple):
    """A regex detector. Its only capture group holds the value and must end the match.

    A value shorter than `min_length` is dropped, but its match still consumes the text. `needs` is
    a prefilter: every match contains one of these substrings, so texts without any are skipped.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/]"
# Parts of scheme://user:password@host. A password may contain "@", so it ends at the last one.
_USER, _PASSWORD = r"""[^\s:/?#@"'<>]""", r"""[^\s/?#"'<>]"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        6,
        _ASSIGNMENT_OPERATORS,
    ),
    Detector("access", IDENTIFIER, True, "(AKIA[A-Z0-9]{16,})", needs=("AKIA",)),
    Detector("hex", SECRET, True, "([0-9a-f]{24,})"),
    Detector(
        "passphrase",
        SECRET,
        False,
        rf"""(?<![A-Za-z])(?i:pwd|pass|pin|auth|key){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        4,
        _ASSIGNMENT_OPERATORS,
    ),
    # At least 20 Base64 characters, including an uppercase letter, a lowercase letter and a digit.
    Detector(
        "random",
        SECRET,
        False,
        rf"(?<!{_BASE64_CHAR_PATTERN})(?={_BASE64_CHAR_PATTERN}{{20}})(?={_BASE64_CHAR_PATTERN}*?[0-9])(?={_BASE64_CHAR_PATTERN}*?[A-Z])"
        rf"(?={_BASE64_CHAR_PATTERN}*?[a-z])({_BASE64_CHAR_PATTERN}++={{0,2}})",
        needs=tuple("0123456789"),
    ),
    Detector(
        "account",
        IDENTIFIER,
        False,
        rf"(?<![A-Za-z])(?i:user_?name|user|login|uid|account|client_?id|key_?id)"
        rf"{_ASSIGNMENT_PATTERN}([\w.@-]+)",
        2,
        _ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "url",
        ENDPOINT,
        False,
        r"""(?<![a-z])([a-z]{2,12}://[^\s"'<>]+)""",
        needs=("://",),
    ),
    Detector(
        "host",
        ENDPOINT,
        False,
        rf"(?<![A-Za-z])(?i:host_?name|host|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]++(?::\d+)?+)(?!://)",
        3,
        _ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "url_user",
        IDENTIFIER,
        False,
        rf"://({_USER}++)(?=:{_PASSWORD}+@)",
        needs=("://",),
    ),
    Detector(
        "url_password",
        SECRET,
        False,
        rf"://{_USER}*+:({_PASSWORD}+)(?=@)",
        needs=("://",),
    ),
    Detector(
        "url_host",
        ENDPOINT,
        False,
        rf"://{_PASSWORD}+@([\w.-]++(?::\d+)?)",
        needs=("://",),
    ),
)
_PARAGRAPH_BREAK_DETECTOR = Detector(BREAK, BREAK, False, r"(\n[ \t\r]*+\n)")


def find_secrets(
    docs: DataFrame,
    reach: int = 200,
    detectors: Sequence[Detector] = DETECTORS,
    key: str = "doc_id",
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's `key` and its `findings`, sorted by start offset and then detector order.

    A finding has a `kind`, the `start` and `end` of its value in code points (end exclusive), and
    `strong` and `linked` flags. A secret is linked to a non-overlapping identifier or endpoint at
    most `reach` code points away with no blank line in between. Unlinked weak candidates are
    dropped. A null or empty text has no findings. Texts are deduplicated before linking. A very
    long text takes one pass per pattern, and its candidates are sorted in a single task.

    With `whole_matches`, a strong finding starts at the beginning of its match, so an assignment
    includes its name. Link distances are always measured between values.
    """
    detectors = [*detectors, _PARAGRAPH_BREAK_DETECTOR]
    texts = docs.select(col(key).alias("id"), text)
    scanned = materialize(_scan_documents(texts, detectors, text, whole_matches))
    candidates = materialize(_explode_candidates(scanned, detectors))
    start = (col("end") - col("extent")).alias("start")
    finding = struct(start, "detector", "kind", "end", "strong", "linked")
    findings_by_digest = (
        _with_linked_flag(candidates, reach)
        .filter("strong OR linked")
        .groupBy("digest")
        .agg(sort_array(collect_list(finding)).alias("found"))
    )
    findings = transform(
        "found",
        lambda f: struct(f["kind"], f["start"], f["end"], f["strong"], f["linked"]),
    )
    empty_findings = array().cast(FINDINGS_TYPE)
    matched = scanned.filter("digest IS NOT NULL").join(
        materialize(findings_by_digest), "digest", "left"
    )
    return (
        matched.select("id", coalesce(findings.cast(FINDINGS_TYPE), empty_findings))
        .union(scanned.filter("digest IS NULL").select("id", empty_findings))
        .toDF(key, "findings")
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    reach: int = 200,
    detectors: Sequence[Detector] = DETECTORS,
    text: str = "text",
) -> DataFrame:
    """Replace strong findings and linked secrets (see `find_secrets`) with `placeholder`.

    Overlapping or adjacent findings share one placeholder. Usernames, endpoints and texts without
    findings, including nulls, are unchanged. The redaction spans are joined on the text digest, and
    broadcast if they are small enough.
    """
    detectors = [*detectors, _PARAGRAPH_BREAK_DETECTOR]
    scanned = materialize(
        _scan_documents(docs.select(lit(0).alias("id"), text), detectors, text)
    )
    candidates = _with_linked_flag(
        materialize(_explode_candidates(scanned, detectors)), reach
    )
    secrets = candidates.filter(
        col("strong") | (col("linked") & (col("role") == SECRET))
    )
    text_window = Window.partitionBy("digest").orderBy("start", "detector")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = struct(
        coalesce(prev_max_end, lit(0)).alias("start"), col("start").alias("end")
    )
    digest_col = temp_column_name()
    gaps_col = temp_column_name()
    tail_start_col = temp_column_name()
    redactions = (
        secrets.withColumn(
            "gap", when(prev_max_end.isNull() | (col("start") > prev_max_end), gap)
        )
        .groupBy(col("digest").alias(digest_col))
        .agg(
            sort_array(collect_list("gap")).alias(gaps_col),
            F.max("end").alias(tail_start_col),
        )
    )
    clean_segments = array_append(
        _extract_span_texts(col(text), col(gaps_col)),
        substr(text, col(tail_start_col) + 1),
    )
    joined = docs.join(
        broadcast_if_small(redactions), text_digest(text) == col(digest_col), "left"
    )
    redacted = struct(
        nvl2(digest_col, array_join(clean_segments, placeholder), text).alias(text)
    )
    return with_struct_fields(joined, redacted, [text]).drop(
        digest_col, gaps_col, tail_start_col
    )


def _extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's text. UTF-32 is fixed-width, so slicing needs no scan of the text."""

    def extract_span(utf32_bytes: Column, span: Column) -> Column:
        span_bytes = substr(
            utf32_bytes, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        # Prepend a space so the decoder does not treat a leading U+FEFF as a byte order mark.
        padded = decode(concat(lit(" ".encode("utf-32-be")), span_bytes), "UTF-32")
        return substr(padded, lit(2))

    utf32_bytes = encode(make_valid_utf8(text), "UTF-32")
    return let(
        utf32_bytes,
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )


def _find_matches(
    text: Column, detector: Detector, detector_index: int, whole_match: bool
) -> Column:
    """Return each match's value length and `stride`, the distance between consecutive match ends.

    `extent` is the length to report: that of the full match if `whole_match`, else of the value.
    """

    def compute_lengths(values: Column) -> Column:
        strides = regexp_extract_all(text, lit(rf"\G(?s:.*?){detector.pattern}"), 0)
        reported = (
            regexp_extract_all(text, lit(detector.pattern), 0)
            if whole_match
            else values
        )
        matches = arrays_zip(values, strides, reported)
        lengths = transform(
            matches.cast(
                "array<struct<value: string, stride: string, reported: string>>"
            ),
            lambda match: struct(
                lit(detector_index).alias("detector"),
                length(match["value"]).alias("length"),
                length(match["stride"]).alias("stride"),
                length(match["reported"]).alias("extent"),
            ),
        )
        return when(size(values) > 0, lengths).otherwise(array())

    passes_prefilter = lit(not detector.needs)
    for substring in detector.needs:
        passes_prefilter |= text.contains(substring)
    values = regexp_extract_all(text, lit(detector.pattern), 1)
    return when(passes_prefilter, let(values, compute_lengths)).otherwise(array())


def _scan_documents(
    docs: DataFrame, detectors: list[Detector], text: str, whole_matches: bool = False
) -> DataFrame:
    """Return each row's matches and, if there are any, its text digest.

    Supporting detectors run only on texts that have a strong match or a candidate secret.
    """
    body = null_to_empty(text)
    primary, supporting = [array()], []
    for index, detector in enumerate(detectors):
        matches = _find_matches(
            body, detector, index, whole_matches and detector.strong
        )
        (primary if detector.strong or detector.role == SECRET else supporting).append(
            matches
        )

    def build_scan_struct(primary_matches: Column) -> Column:
        matches = concat(primary_matches, *supporting).alias("matches")
        return when(
            size(primary_matches) > 0,
            struct(text_digest(body).alias("digest"), matches),
        )

    return docs.select(
        "id", let(concat(*primary), build_scan_struct).alias("scan")
    ).select("id", "scan.*")


def _explode_candidates(scanned: DataFrame, detectors: list[Detector]) -> DataFrame:
    """Return one row per candidate in each distinct text, with its span and paragraph (`scope`)."""

    def get_detector_field(name: str) -> Column:
        return lit([getattr(detector, name) for detector in detectors])[col("detector")]

    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    detector_window = (
        Window.partitionBy("digest", "detector")
        .orderBy("place")
        .rowsBetween(*cumulative_frame)
    )
    text_window = (
        Window.partitionBy("digest")
        .orderBy("end", "detector")
        .rowsBetween(*cumulative_frame)
    )
    return (
        scanned.filter("digest IS NOT NULL")
        .select("digest", "matches")
        .dropDuplicates(["digest"])
        .select("digest", posexplode("matches").alias("place", "match"))
        .select("digest", "place", "match.*")
        .withColumn("end", F.sum("stride").over(detector_window))
        .filter(col("length") >= get_detector_field("min_length"))
        .withColumns(
            {name: get_detector_field(name) for name in ("kind", "role", "strong")}
        )
        .withColumn("scope", count_if(col("role") == BREAK).over(text_window))
        .filter(col("role") != BREAK)
        .withColumn("start", col("end") - col("length"))
        .select(
            "digest",
            "scope",
            "detector",
            "kind",
            "role",
            "strong",
            "start",
            "end",
            "extent",
        )
    )


def _with_linked_flag(candidates: DataFrame, reach: int) -> DataFrame:
    """Add `linked` using an interval self-join on buckets of `reach` + 1 code points.

    Each candidate is compared only with those in nearby buckets. Matches of the same kind do not
    overlap, so the comparisons per candidate depend on `reach` rather than on the text length.
    """

    def explode_buckets(margin: int) -> Column:
        start = col("start") - margin
        end = col("end") + margin
        return explode(sequence(floor(start / (reach + 1)), floor(end / (reach + 1))))

    left = candidates.withColumn("stretch", explode_buckets(reach)).alias("own")
    right = candidates.withColumn("stretch", explode_buckets(0)).alias("other")
    gap = expr("greatest(own.start - other.end, other.start - own.end)")
    is_complementary = (col("own.role") == SECRET) != (col("other.role") == SECRET)
    same_bucket = expr(
        "own.digest = other.digest AND own.scope = other.scope AND own.stretch = other.stretch"
    )
    linked = (
        left.join(
            right, same_bucket & is_complementary & gap.between(0, reach), "left_semi"
        )
        .select("digest", "detector", "start", lit(True).alias("linked"))
        .distinct()
    )
    return candidates.join(linked, ["digest", "detector", "start"], "left").fillna(
        False, ["linked"]
    )
