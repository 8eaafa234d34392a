"""Topic modelling that clusters tweets into themes using only their words.

Tweets are too short to cover several topics, so each is assigned one theme. The model is a mixture
of multinomials fitted by expectation maximisation (EM), stored as a table with one row per word and
one column per theme. Each iteration broadcasts the rows of the most frequent words, up to a size
limit, so tweets are scored within their partitions and each task shuffles one row of partial sums
per broadcast word. Rows for rarer words are joined to the tweets that contain them, so the
vocabulary size is unbounded and only those tweets are shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    lit,
    log,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tagtide.models.mixture import best_themes, word_sums
from tagtide.operators.ranking import top_k
from tagtide.session import BROADCAST_BYTES, IterationState, materialize


@dataclass(frozen=True)
class ThemeSettings:
    """Settings for fitting the theme model.

    The vocabulary contains words found in at least `min_tweets` tweets and at most `max_share` of
    all tweets. Fitting stops when the per-word log-likelihood gain is decreasing and below
    `tolerance`. `broadcast_bytes` caps the size of the broadcast probabilities, at eight bytes per
    word and theme. It affects shuffle volume but not the vocabulary.
    """

    themes: int = 20
    tolerance: float = 0.005
    min_tweets: int = 3
    max_share: float = 0.1
    smoothing: float = 1.0
    broadcast_bytes: int = BROADCAST_BYTES


def assign_themes(
    documents: DataFrame, settings: ThemeSettings = ThemeSettings()
) -> DataFrame:
    """Fit the model and return each document's `id`, `words`, `tags` and `theme`.

    `theme` is null for documents with no words in the vocabulary.
    """
    documents = materialize(documents.select("id", "words", "tags"))
    theme_cols = [f"theme_{i}" for i in range(settings.themes)]
    state = IterationState()
    best_avg_loglik = -math.inf
    gain = math.inf
    counts = state.advance(_init_random_counts(documents, theme_cols, settings))
    if counts.isEmpty():
        return documents.withColumn("theme", lit(None).cast("int"))
    is_rare = _is_rare(counts, settings.broadcast_bytes // (8 * len(theme_cols)))
    bags = materialize(_build_bags_of_words(documents, counts.filter(is_rare)))
    while True:
        n_tokens, loglik, *totals = counts.selectExpr(
            *(f"sum({c})" for c in counts.columns[1:])
        ).first()
        log_probs = counts.withColumns(
            {
                t: expr(f"nvl(ln({t} / {total!r}D), 0D)")
                for t, total in zip(theme_cols, totals)
            }
        )
        if loglik is not None:
            gain, previous_gain = loglik / n_tokens - best_avg_loglik, gain
            if gain < settings.tolerance and gain <= previous_gain < math.inf:
                break
            best_avg_loglik = max(best_avg_loglik, loglik / n_tokens)
        with _score_bags(
            bags, log_probs, is_rare, theme_cols, word_sums, counts.schema
        ) as stats:
            counts = state.advance(_counts(stats, theme_cols, settings))
    label_schema = bags.select("id", lit(None).cast("int").alias("theme")).schema
    with _score_bags(
        bags, log_probs, is_rare, theme_cols, best_themes, label_schema
    ) as labels:
        return materialize(documents.join(labels, "id", "left"))


def describe_themes(documents: DataFrame, k: int = 8) -> DataFrame:
    """Return each theme's `n_tweets` and its `k` most distinctive `words` and `hashtags`."""
    theme_sizes = documents.groupBy("theme").agg(count("*").alias("n_tweets"))
    n_documents = documents.count()
    summary = theme_sizes
    for terms_col, name in (("words", "words"), ("tags", "hashtags")):
        top_terms = _get_top_terms(
            documents, terms_col, theme_sizes, n_documents, k
        ).toDF("theme", name)
        summary = summary.join(top_terms, "theme", "left")
        summary = summary.withColumn(name, coalesce(name, array()))
    return summary


def _get_top_terms(
    documents: DataFrame,
    terms_col: str,
    theme_sizes: DataFrame,
    n_documents: int,
    k: int,
) -> DataFrame:
    """Return the top `k` terms per theme, ranked by in-theme count times log lift."""
    occurrences = documents.select("theme", explode(terms_col).alias("term"))
    total_count = F.sum("count").over(Window.partitionBy("term"))
    lift = (col("count") / col("n_tweets")) / (total_count / n_documents)
    scored = (
        occurrences.groupBy("theme", "term")
        .count()
        .join(theme_sizes, "theme", "left")
        .withColumn("score", col("count") * log(lift))
        .filter(col("score") > 0)
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return (
        top_k(scored, ["theme"], [desc("score"), "term"], k)
        .groupBy("theme")
        .agg(sorted_terms)
    )


def _counts(
    stats: DataFrame, theme_cols: Sequence[str], settings: ThemeSettings
) -> DataFrame:
    """Aggregate each word's frequency (`n`), log-likelihood (`fit`) and smoothed theme counts."""
    sums = (
        expr(f"sum({theme}) + {settings.smoothing}D AS {theme}") for theme in theme_cols
    )
    return stats.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("fit").alias("fit"), *sums
    )


def _init_random_counts(
    documents: DataFrame, theme_cols: Sequence[str], settings: ThemeSettings
) -> DataFrame:
    """Build the initial vocabulary counts by hashing each document to a pseudorandom theme."""
    max_tweets = max(settings.max_share * documents.count(), settings.min_tweets)
    tokens = documents.selectExpr(
        f"pmod(xxhash64(id), {len(theme_cols)}) AS lot", "explode(words) word"
    )
    one_hot = (f"double(lot = {i}) AS {theme}" for i, theme in enumerate(theme_cols))
    stats = tokens.filter("word IS NOT NULL").selectExpr(
        "word", "1 n", "double(NULL) fit", *one_hot
    )
    return _counts(stats, theme_cols, settings).filter(
        col("n").between(settings.min_tweets, max_tweets)
    )


def _is_rare(counts: DataFrame, n_common: int) -> Column:
    """Return a predicate on `n` that excludes at most the `n_common` most frequent words."""
    first_rare = counts.select("n").orderBy(desc("n")).offset(n_common).first()
    return lit(False) if first_rare is None else col("n") <= first_rare.n


def _build_bags_of_words(documents: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Return one row per `id` with all its `words` and the subset that are `rare_words`."""
    tokens = documents.select("id", explode("words").alias("word"))
    rare_tokens = tokens.join(rare_words, "word", "left_semi")
    return (
        documents.select("id", "words")
        .unionByName(rare_tokens, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            flatten(collect_list("words")).alias("words"),
            collect_list("word").alias("rare_words"),
        )
    )


def _with_rare_scores(
    bags: DataFrame, rare_log_probs: DataFrame, theme_cols: Sequence[str]
) -> DataFrame:
    """Add the per-theme log-likelihood of each bag's rare words. Bags with none skip the join."""
    scores = (
        bags.select(col("id").alias("owner"), explode("rare_words").alias("word"))
        .join(rare_log_probs, "word")
        .groupBy("owner")
        .agg(array(*map(F.sum, theme_cols)).alias("rare_scores"))
    )
    has_rare = size("rare_words") > 0
    scored = bags.filter(has_rare).join(scores, expr("id <=> owner")).drop("owner")
    # Use empty arrays instead of nulls: Spark converts consecutive null arrays to Arrow very slowly.
    unscored = bags.filter(~has_rare).withColumn(
        "rare_scores", array().cast("array<double>")
    )
    return unscored.unionByName(scored)


@contextmanager
def _score_bags(
    bags: DataFrame,
    log_probs: DataFrame,
    is_rare: Column,
    theme_cols: Sequence[str],
    score_fn: Callable,
    schema: StructType,
) -> Iterator[DataFrame]:
    """Yield the result of applying `score_fn` to the bags under the model `log_probs`.

    The result is only valid inside the `with` block because the broadcast is destroyed on exit.
    """
    common = log_probs.filter(~is_rare).select("word", *theme_cols).toArrow()
    broadcast_model = bags.sparkSession.sparkContext.broadcast(
        (
            common["word"].combine_chunks(),
            np.stack([common[t].to_numpy() for t in theme_cols]),
        )
    )
    try:
        yield _with_rare_scores(bags, log_probs.filter(is_rare), theme_cols).mapInArrow(
            lambda batches: score_fn(batches, *broadcast_model.value, schema.names),
            schema,
        )
    finally:
        broadcast_model.destroy()
