"""Per-host page template inference from equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of its host. Tokens emitted together by a
template share a vector, whereas content tokens rarely do. Frequent tokens with the same vector form
a class. Classes are validated across all pages for consistent order and position within an
enclosing class, and then nested. The containers left for content are the template's slots.

Vectors are never collected. They are aggregated map-side into signatures, which tolerates any skew
in pages per host. The HTML is parsed once; all later steps operate on token hashes.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    struct,
    xxhash64,
)

from tagtide.llm.batches import (
    lengths_to_offsets,
    get_chunk_texts,
    with_computed_columns,
)
from tagtide.llm.markup import BOX, TWIN, Block, parse_page
from tagtide.llm.url_filter import url_host
from tagtide.session import broadcast_if_small, materialize

# A token must appear on more than this fraction of its host's pages to be flagged `usual`.
MAJORITY_SHARE = 0.5
# With fewer pages than this, paragraph counts or text can match by chance.
CONFIDENT_SUPPORT = 10
# Multiplier for static text in a slot's weight. Only decisive on hosts with many duplicate pages.
FIXED_WEIGHT = 0.1

_END, _TEXT = -1, -2
_NO_TOKEN = -1
_TOKEN_FIELDS = {
    "token": np.int64,
    "form": np.int8,
    "turn": np.int32,
    "weight": np.float32,
}
_TOKENS_SCHEMA = (
    "tokens array<struct<token: long, form: byte, turn: int, weight: float>>"
)
_TOKEN_CONTEXTS_SCHEMA = (
    "host string, token long, after long, inside long, owner long, around long, "
    "is_slot boolean, weight double"
)


class _EquivalenceClass(NamedTuple):
    signature: int
    usual: bool


def infer_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.1,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Infer page templates, returning one row per `host` and template `token`.

    - `class_id` is shared by all tokens of a valid class. `parent` is the preceding token of the
      enclosing class, or -1 at the top level.
    - `is_text` flags static text; `has_own_tag` is true if the token's element is in its class.
    - `support` and `share` are the number and fraction of the host's pages containing the token.
    - `is_slot` flags a start tag that opens a slot; `weight` is the slot's mean amount of prose.

    A class must contain a tag and appear on at least `min_pages` and `min_share` of its host's
    pages. A class that is inconsistently ordered or overlaps another is split into its elements.
    Template size is bounded by the tokens of 1 / `min_share` average pages. Pages with identical
    tokens are deduplicated, null HTML is treated as empty, and pages without a host are ignored.
    """
    if min_pages < 2 or not 0 < min_share <= 1:
        raise ValueError(
            "a class needs at least two pages and a share above 0 and up to 1"
        )
    host_pages_df = pages.select(url_host(url).alias("host"), col(html).alias("html"))
    tokenised_df = with_computed_columns(
        host_pages_df.filter("host != ''"), "html", _TOKENS_SCHEMA, _tokenise_pages
    ).drop("html")
    tokenised_df = tokenised_df.withColumn("page", xxhash64("tokens.token"))
    tokenised_df = materialize(tokenised_df.dropDuplicates(["host", "page"]))
    classes_df = materialize(_find_frequent_classes(tokenised_df, min_pages, min_share))
    return _build_class_hierarchy(
        classes_df, _find_token_contexts(tokenised_df, classes_df)
    )


def _tokenise_pages(chunk: pa.StructArray) -> dict:
    """Return each page's tokens in order. `turn` is the token's running occurrence count."""
    entries, lengths = [], []
    for html in get_chunk_texts(chunk):
        events = parse_page(html.decode(errors="replace")).events
        token_counts = Counter()
        seen_elements = set()
        for event in events:
            if isinstance(event, Block):
                token = event.token
                form = _TEXT
                weight = event.weight
            elif event in seen_elements:
                token, form, weight = event.token + 1, _END, 0
            else:
                token, form, weight = event.token, event.form, 0
                seen_elements.add(event)
            token_counts[token] += 1
            entries.append((token, form, token_counts[token], weight))
        lengths.append(len(events))
    table = np.array(entries, list(_TOKEN_FIELDS.items()))
    tokens = pa.StructArray.from_arrays(
        [table[name].copy() for name in _TOKEN_FIELDS], _TOKEN_FIELDS
    )
    return {
        "tokens": pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), tokens
        )
    }


def _find_frequent_classes(
    tokenised_df: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the tokens of frequent classes, each with the `signature` of its occurrence vector."""
    page_counts_df = tokenised_df.groupBy("host").agg(count("*").alias("n_pages"))
    token_stats_df = (
        tokenised_df.select("host", "page", inline("tokens"))
        .groupBy("host", "token")
        .agg(
            bit_xor(xxhash64("page", "turn")).alias("signature"),
            count_if(col("turn") == 1).alias("support"),
            bool_and(col("turn") == 1).alias("single"),
            bool_and(col("form") == _TEXT).alias("is_text"),
        )
    )
    return (
        token_stats_df.filter(col("support") >= min_pages)
        .join(
            broadcast_if_small(page_counts_df.filter(col("n_pages") >= min_pages)),
            "host",
        )
        .withColumn("share", col("support") / col("n_pages"))
        .filter(col("share") >= min_share)
        .withColumn(
            "untagged",
            bool_and("is_text").over(Window.partitionBy("host", "signature")),
        )
        .filter("NOT untagged")
        .drop("n_pages", "untagged")
    )


def _find_token_contexts(tokenised_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return the distinct contexts in which class tokens occur (see _TOKEN_CONTEXTS_SCHEMA)."""
    is_usual = (
        col("single")
        & (col("share") > MAJORITY_SHARE)
        & (col("support") >= CONFIDENT_SUPPORT)
    )
    members = collect_list(struct("token", "signature", is_usual)).alias("members")

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes_by_host: dict[str, dict[int, _EquivalenceClass]] = {}
            contexts_by_host: defaultdict[str, Counter] = defaultdict(Counter)
            for row, host in enumerate(batch["host"].to_pylist()):
                if host not in classes_by_host:
                    host_members = structs_to_tuples(batch["members"][row])
                    classes_by_host[host] = {
                        token: _EquivalenceClass(*fields)
                        for token, *fields in host_members
                    }
                _record_page_contexts(
                    structs_to_tuples(batch["tokens"][row]),
                    classes_by_host[host],
                    contexts_by_host[host],
                )
            rows = [
                (host, *key, float(weight))
                for host in contexts_by_host
                for key, weight in contexts_by_host[host].items()
            ]
            names = [column.split()[0] for column in _TOKEN_CONTEXTS_SCHEMA.split(", ")]
            yield pa.record_batch([pa.array(column) for column in zip(*rows)], names)

    host_classes_df = broadcast_if_small(classes_df.groupBy("host").agg(members))
    return (
        tokenised_df.drop("page")
        .join(host_classes_df, "host")
        .mapInArrow(extract_contexts, _TOKEN_CONTEXTS_SCHEMA)
    )


def structs_to_tuples(structs: pa.ListScalar) -> Iterable[tuple]:
    """Convert an Arrow list of structs to tuples. A null list is treated as empty."""
    if not structs.is_valid:
        return ()
    return zip(
        *(field.to_numpy(False).tolist() for field in structs.values.flatten()),
        strict=True,
    )


def _record_page_contexts(
    tokens: Iterable[tuple],
    classes: dict[int, _EquivalenceClass],
    context_weights: Counter,
) -> None:
    """Record the predecessor and nesting of each class token on a page in `context_weights`.

    `after` is the previous token in the same class, wrapping around so that a repeating class also
    has a consistent order. `inside` is the most recent token of the enclosing class. `owner` is the
    element's start tag if it is in the same class; `around` is the nearest outer tag with a class.
    """
    last_token_by_class: dict[int | None, int] = {}
    parent_by_class: dict[int, int] = {}
    records: list[list] = []
    # One entry per open element: its tag, its class, the nearest tag with a class, that tag's
    # class, the class enclosing that one, and the weight accumulator of the current slot.
    stack = [(_NO_TOKEN, None, _NO_TOKEN, None, None, [0.0])]
    for token, form, _, weight in tokens:
        tag, tag_class, nearest_tag, nearest_class, outer_class, slot_acc = stack[-1]
        token_class = classes.get(token)
        signature = token_class and token_class.signature
        if form >= 0:
            is_slot = form == BOX or (
                form == TWIN and token_class is not None and token_class.usual
            )
            slot_acc = [0.0] if is_slot else slot_acc
            tag = token
            tag_class = signature
            if token_class:
                nearest_tag, nearest_class, outer_class = (
                    token,
                    signature,
                    outer_class if signature == nearest_class else nearest_class,
                )
            stack.append(
                (tag, tag_class, nearest_tag, nearest_class, outer_class, slot_acc)
            )
        slot_acc[0] += weight * FIXED_WEIGHT if token_class else weight
        if token_class:
            parent_token = last_token_by_class.get(
                outer_class if signature == nearest_class else nearest_class, _NO_TOKEN
            )
            if form == _TEXT:
                # Position a static paragraph by its own class, not by similar sibling elements.
                parent_token = parent_by_class.get(signature, parent_token)
            parent_by_class[signature] = parent_token
            owner_tag = tag if signature == tag_class else _NO_TOKEN
            slot_weight = slot_acc if form >= 0 and is_slot else None
            records.append(
                [
                    token,
                    last_token_by_class.get(signature),
                    parent_token,
                    owner_tag,
                    stack[-2][2],
                    slot_weight,
                ]
            )
            last_token_by_class[signature] = token
        if form == _END:
            stack.pop()
    for token, prev_token, *position, slot_weight in records:
        prev_token = (
            last_token_by_class[classes[token].signature]
            if prev_token is None
            else prev_token
        )
        context_weights[(token, prev_token, *position, slot_weight is not None)] += (
            slot_weight[0] if slot_weight else 0
        )


def _build_class_hierarchy(classes_df: DataFrame, contexts_df: DataFrame) -> DataFrame:
    token_stats_df = contexts_df.groupBy("host", "token").agg(
        (F.min("after") == F.max("after")).alias("in_order"),
        F.min("inside").alias("first_place"),
        F.max("inside").alias("last_place"),
        F.min("owner").alias("owner"),
        F.min("around").alias("around"),
        bool_or("is_slot").alias("is_slot"),
        F.sum(F.round("weight").cast("long")).alias("weight"),
    )
    class_window = Window.partitionBy("host", "signature")
    is_nested = F.min("first_place").over(class_window) == F.max("last_place").over(
        class_window
    )
    return (
        classes_df.join(token_stats_df, ["host", "token"])
        .withColumn("valid", bool_and("in_order").over(class_window) & is_nested)
        .withColumn("has_own_tag", col("owner") != _NO_TOKEN)
        .filter("valid OR has_own_tag")
        .select(
            *("host", "token"),
            expr("if(valid, signature, owner) AS class_id"),
            expr("if(valid, first_place, around) AS parent"),
            *("is_text", "has_own_tag", "support", "share", "is_slot"),
            (col("weight") / col("support")).alias("weight"),
        )
    )
