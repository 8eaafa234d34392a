"""Rule-based URL filtering, with trust and distrust propagation over the host graph as a fallback.

Trust propagates from trusted hosts along outgoing links, as personalised PageRank (Gyöngyi et al.,
2004). Distrust propagates backwards from blocked hosts to the hosts linking to them (Krishnan and
Raj, 2006). Only built-in Spark functions and joins are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    when,
)

from tagtide.llm.columns import ascii_lower, null_to_empty, temp_column_name
from tagtide.session import IterationState, broadcast_if_small, materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"
# A host is a distrust seed if its name contains one of these as a whole word.
SPAM_WORDS = (
    "bet",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_TOLERANCE = 1e-3
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


def url_host(url: Column | str) -> Column:
    """Extract the host between the first `://` and any path, query or fragment, lowercasing A-Z."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_url_path(url: Column | str) -> Column:
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def build_host_links(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Build cross-host edges, where `weight` counts the `source` pages that link to `target`."""
    targets = array_distinct(regexp_extract_all(html, lit(_LINK_HOST_PATTERN), 1))
    return (
        pages.select(url_host(url).alias("source"), explode(targets).alias("target"))
        .withColumn("target", ascii_lower(col("target")))
        .filter("source != target AND source != ''")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def build_domain_links(pages: DataFrame, url: str = "url") -> DataFrame:
    """Build edges from each subdomain to its parent domain, in the `build_host_links` format."""
    parent_domain = regexp_extract("source", r"^[^.]+\.([^.]+\.[\s\S]+)", 1).alias(
        "target"
    )
    hosts_df = pages.select(url_host(url).alias("source")).distinct()
    return hosts_df.select("source", parent_domain, lit(1).alias("weight")).filter(
        "target != ''"
    )


def match_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add `host`, `path`, the best matching `rule` (host and path concatenated) and its `verdict`.

    A rule (see RULES_SCHEMA) matches its host and all subdomains by path prefix. The longest rule
    takes precedence, with ties going to block rules. `rule` and `verdict` are null if none matches.
    A URL that is null or lacks `://` has an empty host and path. Rules with nulls are ignored.
    Host suffixes are only checked up to the maximum number of labels in any rule.
    """
    parsed_df = pages.withColumns(
        {"host": url_host(url), "path": extract_url_path(url)}
    )
    max_dots = rules.agg(F.max(regexp_count("host", lit(r"\.")))).first()[0] or 0
    suffixes = (substring_index("host", ".", -n - 1) for n in range(max_dots + 1))
    domains = array_distinct(array(*suffixes))
    rule_name = concat("domain", "prefix")
    rule_struct = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "prefix"
    )
    normalised_rules_df = rules.select(
        "verdict", ascii_lower(col("host")).alias("domain"), col("path").alias("prefix")
    )
    candidates_col = temp_column_name()
    host_rules_df = (
        parsed_df.select("host")
        .distinct()
        .withColumn("domain", explode(domains))
        .join(normalised_rules_df.dropna(), "domain")
        .groupBy("host")
        .agg(collect_set(rule_struct).alias(candidates_col))
    )
    best_match = array_max(
        F.filter(candidates_col, lambda rule: col("path").startswith(rule["prefix"]))
    )
    return (
        _join_on_host(parsed_df, host_rules_df)
        .withColumns({"rule": best_match["rule"], "verdict": best_match["verdict"]})
        .drop(candidates_col)
    )


def build_seeds_from_rules(
    matched_df: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return `trust` and `distrust` per `host`: the fractions of its pages allowed and blocked.

    A host with one of `spam_words` in its name is fully distrusted.
    """
    has_spam_word = arrays_overlap(split("host", "[^a-z]+"), lit(list(spam_words)))

    def compute_verdict_share(verdict: str) -> Column:
        return avg(col("verdict").eqNullSafe(verdict).cast("double"))

    return matched_df.groupBy("host").agg(
        when(has_spam_word, 0.0).otherwise(compute_verdict_share(ALLOW)).alias("trust"),
        when(has_spam_word, 1.0)
        .otherwise(compute_verdict_share(BLOCK))
        .alias("distrust"),
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = _TOLERANCE,
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for every seed and every host reachable from one.

    `seeds` provides each host's initial `trust` and `distrust`, from 0 to 1. A host's score is
    (1 - `damping`) times its seed score plus `damping` times its neighbours' contributions, which
    are split by link weight. Scores are therefore in units of one seed, regardless of graph size.
    Every score is within `tolerance` of its exact value for any number of seeds, and a host is
    omitted only if its exact scores are below `tolerance`. Null seeds and links without a positive
    weight are ignored; duplicate seeds use the maximum score.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance positive"
        )
    links = links.select("source", "target", "weight").dropna().filter("weight > 0")
    edges_df = materialize(
        links.selectExpr(
            "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, next)",
            "weight",
        )
    )
    out_weights_df = materialize(
        edges_df.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    )
    transitions_df = materialize(
        edges_df.join(out_weights_df, ["kind", "host"]).selectExpr(
            "kind", "host", "next", "weight / total AS share"
        )
    )
    seed_scores_df = seeds.selectExpr(
        "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (kind, own)",
        "host",
    )
    seed_scores_df = (
        seed_scores_df.dropna()
        .filter("own > 0")
        .groupBy("kind", "host")
        .agg(F.max("own").alias("own"))
    )
    state = IterationState()
    scores_df = state.advance(seed_scores_df.withColumn("score", col("own")))
    while True:
        contributions_df = scores_df.join(transitions_df, ["kind", "host"]).select(
            "kind", col("next").alias("host"), expr("score * share AS inflow")
        )
        scores_df = state.advance(
            scores_df.select("kind", "host", "own", "score")
            .unionByName(contributions_df, allowMissingColumns=True)
            .fillna(0.0)
            .groupBy("kind", "host")
            .agg(*(F.sum(name).alias(name) for name in ("own", "score", "inflow")))
            .withColumnRenamed("score", "before")
            .withColumn("score", (1 - damping) * col("own") + damping * col("inflow"))
        )
        # Each L1 delta is at most `damping` times the previous one, which bounds the remaining
        # error. The maximum delta would not, as many small changes can accumulate at one host.
        l1_delta = scores_df.agg(expr("sum(abs(score - before))")).first()[0] or 0.0
        if l1_delta * damping / (1 - damping) < tolerance:
            host_scores_df = (
                scores_df.groupBy("host")
                .pivot("kind", ["trust", "distrust"])
                .sum("score")
            )
            return host_scores_df.fillna(0.0)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    seeds: DataFrame | None = None,
    min_distrust: float = 0.1,
    distrust_ratio: float = 2.0,
    url: str = "url",
) -> DataFrame:
    """Add the `match_rules` columns, host `trust` and `distrust`, and a `verdict` for every row.

    A URL with no matching rule is blocked if its host is a fully distrusted seed, or its distrust
    is at least `min_distrust` and exceeds `distrust_ratio` times its trust. Otherwise it is
    allowed, as are hosts unreachable from any seed. `seeds` defaults to `build_seeds_from_rules`.
    If `min_distrust` is positive, the score error is at most `min_distrust` / 100.
    """
    matched_df = match_rules(pages, rules, url)
    seeds = materialize(build_seeds_from_rules(matched_df) if seeds is None else seeds)
    blocklisted_col = temp_column_name()
    blocklist_df = (
        seeds.filter("distrust >= 1")
        .select("host", lit(True).alias(blocklisted_col))
        .distinct()
    )
    tolerance = min(_TOLERANCE, min_distrust / 100) if min_distrust > 0 else _TOLERANCE
    host_scores_df = propagate_trust(links, seeds, tolerance=tolerance).join(
        blocklist_df, "host", "left"
    )
    scored_df = _join_on_host(matched_df.drop("trust", "distrust"), host_scores_df)
    trust = col("trust")
    distrust = col("distrust")
    is_blocked = col(blocklisted_col) | (distrust >= min_distrust) & (
        distrust > distrust_ratio * trust
    )
    return scored_df.withColumns(
        {
            "verdict": coalesce("verdict", when(is_blocked, BLOCK).otherwise(ALLOW)),
            "trust": coalesce(trust, lit(0.0)),
            "distrust": coalesce(distrust, lit(0.0)),
        }
    ).drop(blocklisted_col)


def _join_on_host(pages: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Left join a table with one row per host. If too large to broadcast, AQE handles host skew."""
    join_key = temp_column_name()
    lookup_df = broadcast_if_small(
        materialize(hosts_df.withColumnRenamed("host", join_key))
    )
    return pages.join(lookup_df, col("host") == col(join_key), "left").drop(join_key)
