import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    floor,
    lit,
    sequence,
    size,
    transform,
)

from tagtide.models.documents import build_tweet_documents
from tagtide.models.suggestions import HashtagModel, backtest
from tagtide.models.themes import ThemeSettings, assign_themes, describe_themes
from tagtide.plans.hashtags import tweet_themes
from tagtide.session import IterationState
from tagtide.sources.recordings import read_table
from tests.support import to_dataframe, open_dataset, collect_sorted_rows, make_tweet

LATER = 10**6
DOCUMENTS_SCHEMA = "id long, words array<string>, tags array<string>"


def test_suggestions_use_words_and_ignore_hashtags_in_text(spark, tmp_path):
    train_tweets = [make_tweet(0, "rain cloud", ["weather"]) for _ in range(4)]
    train_tweets += [make_tweet(0, "goal", ["sport"]) for _ in range(6)]
    train_tweets += [make_tweet(0, "vote", ["news"]) for _ in range(5)] + [
        make_tweet(0, "", ["rare"])
    ]
    holdout_tweets = [
        make_tweet(LATER, "Rain!", ["weather"], id=-1),
        make_tweet(LATER, "#rain \uff03cloud #weather", ["weather", "unseen"], id=-2),
        make_tweet(LATER, "rain", [None]),
        make_tweet(LATER, None, ["weather"]),
        make_tweet(LATER, "rain", ["weather"], lang="de"),
        {**train_tweets[0], "received_at": LATER},
    ]
    actual = collect_sorted_rows(
        backtest(
            to_dataframe(spark, "tweets", train_tweets + holdout_tweets), str(tmp_path)
        )
    )
    assert actual == [
        *((-2, 1, "sport"), (-2, 2, "news"), (-2, 3, "weather")),
        *((-1, 1, "weather"), (-1, 2, "sport"), (-1, 3, "news")),
    ]


def test_pruning_reads_fewer_associations_without_changing_suggestions(
    spark, data_root, tmp_path
):
    tweets_df = read_table(spark, str(data_root / "sf0.01"), "tweets")
    documents_df = build_tweet_documents(tweets_df).filter(size("tags") > 0)
    HashtagModel.train(documents_df.filter("id % 4 > 0")).save(str(tmp_path))
    model = HashtagModel.load(spark, str(tmp_path))
    holdout_df = documents_df.filter("id % 4 = 0")
    associations_by_word = defaultdict(list)
    baseline_scores = dict(model.favourites.collect())
    for word, *association in model.associations.collect():
        associations_by_word[word].append(association)
    expected = []
    for document in holdout_df.collect():
        scores = dict(baseline_scores)
        for hashtag, weight, prior in (
            entry for word in document.words for entry in associations_by_word[word]
        ):
            scores[hashtag] = scores.get(hashtag, prior) + weight
        top_candidates = sorted(
            (-round(score, 12), hashtag) for hashtag, score in scores.items()
        )[:3]
        expected += [
            (document.id, rank, hashtag)
            for rank, (_, hashtag) in enumerate(top_candidates, 1)
        ]
    assert collect_sorted_rows(model.suggest(holdout_df, first_cut=0.1)) == sorted(
        expected
    )
    assert (
        model.evidence(holdout_df, 0.1).count()
        < model.evidence(holdout_df, 0).count() / 10
    )


def test_suggestions_beat_popularity_baseline_on_held_out_tweets(
    spark, data_root, tmp_path
):
    dataset = data_root / "sf0.01"
    suggestions_by_id = defaultdict(set)
    for row in backtest(
        read_table(spark, str(dataset), "tweets"), str(tmp_path)
    ).collect():
        suggestions_by_id[row.id].add(row.hashtag)
    query = """
        SELECT id, [entity.text FOR entity IN hashtag_entities] FROM tweets
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1
    """
    tags_by_id = dict(open_dataset(dataset).execute(query).fetchall())
    hits = sum(
        bool(suggestions & set(tags_by_id[tweet_id]))
        for tweet_id, suggestions in suggestions_by_id.items()
    )
    evaluation = spark.read.parquet(str(tmp_path / "evaluation")).first()
    assert all(len(suggestions) == 3 for suggestions in suggestions_by_id.values())
    assert evaluation.n_tweets == len(suggestions_by_id) > 300
    assert evaluation.hit_share == pytest.approx(hits / len(suggestions_by_id))
    assert evaluation.hit_share > evaluation.baseline_hit_share + 0.07


def test_planted_themes_are_recovered(spark):
    rng = random.Random(6)
    tweets = [
        make_tweet(
            0,
            " ".join(["the", *(f"{topic}{rng.randrange(40)}" for _ in range(6))]),
            [topic],
        )
        for topic in ("cat", "rail", "song")
        for _ in range(200)
    ]
    out_of_vocab_tweets = [
        make_tweet(0, ""),
        make_tweet(0, "#only"),
        make_tweet(0, "the hapax"),
    ]
    documents_df = build_tweet_documents(
        to_dataframe(spark, "tweets", tweets + out_of_vocab_tweets + tweets[:9])
    )
    labelled_df = assign_themes(documents_df, ThemeSettings(themes=3))
    theme_tag_counts = Counter(
        (row.theme, tuple(row.tags)) for row in labelled_df.collect()
    )
    assert sorted(theme_tag_counts.values()) == [3, 200, 200, 200]
    themes = {row.theme: row for row in describe_themes(labelled_df).collect()}
    assert themes.pop(None).n_tweets == 3
    assert sorted(row.hashtags for row in themes.values()) == [
        ["cat"],
        ["rail"],
        ["song"],
    ]
    assert all(
        word.startswith(row.hashtags[0])
        for row in themes.values()
        for word in row.words
    )


def test_large_vocabulary_is_not_truncated(spark):
    group = floor(col("id") / 3)
    words = transform(sequence(lit(0), lit(59)), lambda n: concat_ws("-", group, n))
    documents_df = spark.range(3000).withColumns({"words": words, "tags": lit(["tag"])})
    labelled_df = assign_themes(documents_df, ThemeSettings(themes=2))
    assert labelled_df.select(explode("words")).distinct().count() == 60_000
    assert labelled_df.filter("theme IS NOT NULL").count() == 3000


def make_topic_documents(n_rows):
    """Generate synthetic documents for three topics with skewed word frequencies."""
    rng = random.Random(2)
    weights = [1 / (rank + 5) for rank in range(40)]
    return [
        (
            n,
            [f"{'abc'[n % 3]}{rank}" for rank in rng.choices(range(40), weights, k=6)],
            [],
        )
        for n in range(n_rows)
    ]


def count_shuffle_records(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffle_records(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffle_records(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffle_records(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_fitting_shuffles_word_aggregates_instead_of_tweets(spark, monkeypatch):
    shuffle_counts = []
    original_advance = IterationState.advance

    def spy_advance(state, df):
        df.collect()
        shuffle_counts.append(
            count_shuffle_records(df._jdf.queryExecution().executedPlan())
        )
        return original_advance(state, df)

    monkeypatch.setattr(IterationState, "advance", spy_advance)
    rows = make_topic_documents(6000)
    settings = ThemeSettings(themes=3)
    assign_themes(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), settings)
    word_counts = Counter(word for _, words, _ in rows for word in words)
    assert len(shuffle_counts) > 3
    assert min(shuffle_counts) >= sum(
        n <= settings.max_share * len(rows) for n in word_counts.values()
    )
    assert (
        max(shuffle_counts) <= len(word_counts) * spark.sparkContext.defaultParallelism
    )


def fit_reference_topic_model(rows, initial_themes, settings):
    """Assign themes by expectation maximisation on a dense document-term matrix."""
    word_counts = Counter(word for _, words, _ in rows for word in words or [] if word)
    max_count = settings.max_share * len(rows)
    vocabulary = [
        word for word, n in word_counts.items() if settings.min_tweets <= n <= max_count
    ]
    bags_of_words = {doc_id: Counter() for doc_id in initial_themes}
    for doc_id, words, _ in rows:
        bags_of_words[doc_id].update(words)
    doc_term_matrix = np.array(
        [[bag[word] for word in vocabulary] for bag in bags_of_words.values()]
    )
    responsibilities = np.eye(settings.themes)[list(initial_themes.values())]
    log_likelihood_history = []
    while True:
        word_theme_counts = doc_term_matrix.T @ responsibilities + settings.smoothing
        scores = doc_term_matrix @ np.log(
            word_theme_counts / word_theme_counts.sum(axis=0)
        )
        gains = np.diff(log_likelihood_history)
        if len(gains) > 1 and gains[-1] < settings.tolerance and gains[-1] <= gains[-2]:
            break
        log_likelihoods = np.logaddexp.reduce(scores, axis=1)
        responsibilities = np.exp(scores - log_likelihoods[:, None])
        log_likelihood_history.append(
            log_likelihoods[doc_term_matrix.any(axis=1)].sum() / doc_term_matrix.sum()
        )
    assignments = zip(
        initial_themes, scores.argmax(axis=1), doc_term_matrix.any(axis=1)
    )
    return {
        doc_id: theme
        for doc_id, theme, has_terms in assignments
        if has_terms and doc_id is not None
    }


@pytest.mark.parametrize("n_broadcast", [0, 60, 1000])
def test_themes_match_reference_model_regardless_of_broadcast_size(spark, n_broadcast):
    rows = make_topic_documents(300)
    rows += [
        rows[0],
        (1, ["c30", None], []),
        (None, ["a1", "a35", "b39"], []),
        (None, ["b2"], []),
    ]
    rows += [(-1, None, []), (-2, [], []), (-3, ["hapax"], [])]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    settings = ThemeSettings(
        themes=3, tolerance=0.05, broadcast_bytes=n_broadcast * 3 * 8
    )
    initial_themes = dict(
        documents_df.selectExpr("id", "pmod(xxhash64(id), 3)").collect()
    )
    expected = fit_reference_topic_model(rows, initial_themes, settings)
    actual = assign_themes(documents_df, settings).select("id", "theme").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, expected.get(doc_id)) for doc_id, *_ in rows
    )


def test_recorded_feed_themes_cover_every_english_tweet(spark, data_root):
    dataset = data_root / "sf0.01"
    query = (
        "SELECT count(DISTINCT id) FROM tweets WHERE lang = 'en' AND text IS NOT NULL"
    )
    ((n_tweets,),) = open_dataset(dataset).execute(query).fetchall()
    themes = tweet_themes(spark, str(dataset)).collect()
    assert sum(row.n_tweets for row in themes) == n_tweets
    assert max(row.n_tweets for row in themes) < n_tweets / 2
    assert all(row.words and row.hashtags for row in themes if row.theme is not None)
