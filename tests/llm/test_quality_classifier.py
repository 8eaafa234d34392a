import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tagtide.llm import queries
from tagtide.llm.quality_classifier import classify, train
from tagtide.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELING_FUNCTIONS,
    TokenizedBatch,
    fit_label_model,
    apply_labeling_functions,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_text_df,
    numbered,
    prose,
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((50_000, 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(
        *np.unique(votes @ 3 ** np.arange(5), return_counts=True), 5
    )
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)


def compute_reference_posteriors(votes):
    """Estimate P(good | votes) row by row using expectation-maximisation and Bayes' rule."""
    posteriors = [float(row.count(BAD) < 2) for row in votes]
    for _ in range(200):
        prior = (sum(posteriors) + 1) / (len(votes) + 2)
        joint_probs = [[1 - prior, prior] for _ in votes]
        for column in zip(*votes):
            for label, vote_counts in enumerate(
                ({BAD: 1.0, GOOD: 0.5}, {BAD: 0.01, GOOD: 1.0})
            ):
                non_abstain_votes = [
                    (n, vote) for n, vote in enumerate(column) if vote != ABSTAIN
                ]
                for n, vote in non_abstain_votes:
                    vote_counts[vote] += posteriors[n] if label else 1 - posteriors[n]
                for n, vote in non_abstain_votes:
                    joint_probs[n][label] *= vote_counts[vote] / sum(
                        vote_counts.values()
                    )
        posteriors = [pair[1] / sum(pair) for pair in joint_probs]
    return posteriors


def spoiled(seed):
    """Generate low-quality text by adding symbol noise, uppercasing or repeating words."""
    words = prose(seed).split()
    corruptions = (
        [word + "$#%" for word in words],
        [word.upper() + "!!" for word in words],
        [word for word in words[:12] for _ in range(10)],
    )
    return " ".join(corruptions[seed % 3])


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    corpus = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(300)),
        *map(spoiled, range(60)),
        *[prose(0)] * 150,
    ]
    model = train(numbered(spark, corpus), max_training_rows=400)
    texts = [
        *map(prose, range(500, 520)),
        *map(spoiled, range(500, 520)),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        classify(numbered(spark, texts).withColumn("score", lit("old")), model)
    )
    assert [row.kept for row in rows[:43]] == [True] * 20 + [False] * 23
    assert all(0 <= row.score <= 1 and 0 <= row.weak_label <= 1 for row in rows)


def test_weak_labels_match_reference_posteriors(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(40)),
        *map(spoiled, range(15)),
        *[prose(0)] * 10,
    ]
    docs = numbered(spark, texts)
    vote_patterns = [
        int(
            apply_labeling_functions(
                TokenizedBatch([(text or "").encode()]), LABELING_FUNCTIONS
            )[0]
        )
        for text in texts
    ]
    votes = [
        [pattern // 3**n % 3 for n in range(len(LABELING_FUNCTIONS))]
        for pattern in vote_patterns
    ]
    actual = [
        row.weak_label for row in collect_sorted_by_id(classify(docs, train(docs)))
    ]
    assert actual == pytest.approx(compute_reference_posteriors(votes), abs=1e-5)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = numbered(spark, map(prose, range(100)))
    assert classify(docs, train(docs)).filter("NOT kept").isEmpty()


def test_handles_empty_input(spark):
    model = train(create_text_df(spark, []))
    assert classify(create_text_df(spark, []), model).collect() == []
    assert classify(numbered(spark, ["a text"]), model).first().score == 0.5


def test_predictions_match_held_out_labels_on_sample_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores_df = queries.quality_scores(spark, data_dir)
    labeled_df = scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    keep_rate_by_label = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.08
