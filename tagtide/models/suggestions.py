"""Hashtag recommendations based on historical word-hashtag co-occurrence."""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    lit,
    nth_value,
    size,
    struct,
    when,
    zeroifnull,
)

from tagtide.functions.time import MINUTE, received_ms
from tagtide.models.documents import build_tweet_documents
from tagtide.operators.ranking import top_k
from tagtide.session import cached, checkpoint, materialize
from tagtide.sinks import console

NUM_SUGGESTIONS = 3

_FIRST_CUT, _CUT_RATIO = 1 / 128, 8
# Round scores so that those differing only by floating-point error are treated as ties.
_ROUNDING_DIGITS = 12
_ASSOCIATIONS_SCHEMA = "word string, hashtag string, weight double, share double"
_POPULAR_HASHTAGS_SCHEMA = "hashtag string, share double"


@dataclass(frozen=True)
class HashtagModel:
    """Model that scores a hashtag as its overall `share` of tweets plus a `weight` per word.

    The weight measures how much more likely the hashtag is given the word than it is overall.
    `favourites` holds the most frequent hashtags, the fallback when the words are uninformative.
    """

    associations: DataFrame
    favourites: DataFrame

    @classmethod
    def train(
        cls, documents: DataFrame, alpha: float = 5, min_weight: float | None = None
    ) -> Self:
        """Train the model on rows of distinct `words` and distinct `tags`.

        `alpha` is a smoothing pseudocount added to each word's tweet count, which down-weights
        rare words. Every co-occurring word-hashtag pair gets a weight. If `min_weight` is set,
        weaker associations are pruned for a smaller, faster model.
        """
        n_documents = max(documents.count(), 1)
        tagged = documents.select("words", explode("tags").alias("hashtag"))
        shares = tagged.groupBy("hashtag").agg(
            (count("*") / n_documents).alias("share")
        )
        word_counts = (
            documents.select(explode("words").alias("word")).groupBy("word").count()
        )
        pair_counts = (
            tagged.select("hashtag", explode("words").alias("word"))
            .groupBy("word", "hashtag")
            .agg(count("*").alias("together"))
        )
        smoothed_count = col("count") + alpha
        excess_count = col("together") - col("count") * col("share")
        associations = (
            pair_counts.join(word_counts, "word")
            .join(shares, "hashtag")
            .select(
                "word",
                "hashtag",
                (excess_count / smoothed_count).alias("weight"),
                "share",
            )
        )
        if min_weight is not None:
            associations = associations.filter(col("weight") >= min_weight)
        return cls(
            associations,
            shares.orderBy(desc("share"), "hashtag").limit(NUM_SUGGESTIONS),
        )

    def save(self, path: str) -> None:
        self.associations.write.parquet(f"{path}/associations")
        self.favourites.write.parquet(f"{path}/favourites")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.schema(_ASSOCIATIONS_SCHEMA).parquet(f"{path}/associations"),
            spark.read.schema(_POPULAR_HASHTAGS_SCHEMA).parquet(f"{path}/favourites"),
        )

    def suggest(self, texts: DataFrame, first_cut: float = _FIRST_CUT) -> DataFrame:
        """Return the exact top-k hashtags (`id`, `rank`, `hashtag`) for rows of `id` and `words`.

        Frequent words co-occur with most hashtags, so joining all associations would approach a
        cross join of texts and hashtags. Only those whose weight or share meets a threshold are
        joined. Positive weights and shares sum to at most the number of tags per tweet, which
        bounds the rows per word regardless of model size. The pruned associations give bounds on
        every score, and the threshold is lowered only for texts whose top hashtags those bounds
        cannot confirm (Cao and Wang, 2004).
        """
        pending = materialize(texts.select("id", "words"))
        threshold = first_cut
        results = []
        while True:
            candidates = materialize(self._contenders(pending, threshold))
            results.append(candidates)
            pending = materialize(pending.join(candidates, "id", "left_anti"))
            if pending.isEmpty() or self.favourites.isEmpty():
                break
            threshold /= _CUT_RATIO
        scores = (
            reduce(DataFrame.union, results)
            .join(texts.select("id", "words"), "id")
            .withColumn("word", explode_outer("words"))
            .join(self.associations.drop("share"), ["word", "hashtag"], "left")
            .groupBy("id", "hashtag")
            .agg(F.round(_score_expr(), _ROUNDING_DIGITS).alias("score"))
        )
        ranked = top_k(scores, ["id"], [desc("score"), "hashtag"], NUM_SUGGESTIONS)
        return ranked.select("id", "rank", "hashtag")

    def evidence(self, texts: DataFrame, threshold: float) -> DataFrame:
        """Return each text's word associations whose weight or share meets the threshold.

        A word's pruned associations are aggregated into one row with a null hashtag, holding the
        maximum score increase (`gain`), the maximum decrease (`loss`) and the maximum `share`.
        """
        meets_threshold = greatest("weight", "share") >= threshold
        bounds = (
            self.associations.filter(~meets_threshold)
            .groupBy("word")
            .agg(
                greatest(F.max("weight"), lit(0)).alias("gain"),
                greatest(-F.min("weight"), lit(0)).alias("loss"),
                F.max("share").alias("share"),
            )
        )
        lookup = self.associations.filter(meets_threshold).unionByName(
            bounds, allowMissingColumns=True
        )
        return (
            texts.select("id", explode("words").alias("word"))
            .join(lookup, "word")
            .drop("word")
        )

    def _contenders(self, texts: DataFrame, threshold: float) -> DataFrame:
        """Return candidate hashtags for texts where no pruned hashtag can reach the top k."""
        fallback = self.with_favourites(texts).select("id", inline("favourites"))
        partial_scores = (
            self.evidence(texts, threshold)
            .unionByName(fallback, allowMissingColumns=True)
            .repartition("id")
            .groupBy("id", "hashtag")
            .agg(
                _score_expr().alias("score"),
                F.max("share").alias("share"),
                *(zeroifnull(F.sum(name)).alias(name) for name in ("gain", "loss")),
            )
        )
        is_pruned = col("hashtag").isNull()
        frame = Window.unboundedPreceding, Window.unboundedFollowing
        window = (
            Window.partitionBy("id")
            .orderBy(is_pruned, desc("score"))
            .rowsBetween(*frame)
        )
        kth_score = nth_value(when(~is_pruned, col("score")), NUM_SUGGESTIONS).over(
            window
        )
        margin = F.sum(col("gain") + col("loss")).over(window) + 10.0 ** (
            1 - _ROUNDING_DIGITS
        )
        bounds = {
            "bar": coalesce(kth_score - margin, lit(-math.inf)),
            "rival": F.max(when(is_pruned, col("share"))).over(window),
        }
        return (
            partial_scores.withColumns(bounds)
            .filter(
                ~is_pruned & expr("score >= bar AND (rival IS NULL OR rival < bar)")
            )
            .select("id", "hashtag", "share")
        )

    def with_favourites(self, texts: DataFrame) -> DataFrame:
        top_hashtags = self.favourites.agg(
            collect_list(struct("hashtag", "share"))
        ).scalar()
        return texts.withColumn("favourites", top_hashtags)


def _score_expr() -> Column:
    return F.max("share") + zeroifnull(F.sum("weight"))


def evaluate(
    model: HashtagModel, suggestions: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute the per-document hit rate of the suggestions and of the popularity baseline."""
    suggested = suggestions.groupBy("id").agg(
        collect_list("hashtag").alias("suggested")
    )
    hit, baseline_hit = (
        zeroifnull(arrays_overlap("tags", prediction_col).cast("int"))
        for prediction_col in ("suggested", "favourites.hashtag")
    )
    return (
        model.with_favourites(documents)
        .join(suggested, "id", "left")
        .agg(
            count("*").alias("n_tweets"),
            avg(hit).alias("hit_share"),
            avg(baseline_hit).alias("baseline_hit_share"),
        )
    )


def backtest(
    tweets: DataFrame,
    path: str,
    holdout_ms: int = 5 * MINUTE,
    min_weight: float | None = None,
) -> DataFrame:
    """Hold out the latest tagged tweets, train on the rest and suggest hashtags for the holdout.

    The model is saved to and reloaded from `path`/model. Metrics are written to `path`/evaluation.
    """
    spark = tweets.sparkSession
    latest_ms = tweets.agg(F.max(received_ms())).first()[0] or 0
    is_test = col("received_ms") > latest_ms - holdout_ms
    with cached(build_tweet_documents(tweets).filter(size("tags") > 0)) as documents:
        HashtagModel.train(documents.filter(~is_test), min_weight=min_weight).save(
            f"{path}/model"
        )
        model = HashtagModel.load(spark, f"{path}/model")
        test_documents = documents.filter(is_test)
        suggestions = checkpoint(model.suggest(test_documents.select("id", "words")))
        evaluate(model, suggestions, test_documents).write.parquet(f"{path}/evaluation")
    if console.is_enabled():
        template = "Hits in {n_tweets} held-out tweets: {hit_share}, baseline {baseline_hit_share}"
        console.show(spark.read.parquet(f"{path}/evaluation"), ["n_tweets"], template)
    return suggestions
