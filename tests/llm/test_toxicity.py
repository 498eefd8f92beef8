import numpy as np
import pytest

from starmart.llm.chain import (
    ClassifierChain,
    SparseFeatures,
    LinearModel,
    TrainingConfig,
    predict_out_of_fold,
)
from starmart.llm.queries import in_fold, read_table
from starmart.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import make_corpus, make_documents, random_text
from tests.support import get_data_dir, create_df, collect_records, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, insult int, threat boolean, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def to_sparse_features(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseFeatures(rows, columns, np.ones(len(rows)), matrix.shape)


@pytest.fixture(scope="module")
def classifier(spark):
    # The toxic words are synthetic placeholders.
    texts = [
        f"{random_text(n, 20)} {['blorf', 'zap', '', ''][n % 4]}" for n in range(120)
    ]
    labels = [(n, int(n % 4 == 0), n % 4 == 1, int(n % 4 < 2)) for n in range(120)]
    labels += [labels[0], (None, 1, True, 1), (2, None, None, 1), (120, 0, False, 0)]
    documents_df = make_corpus(spark, [*texts, None])
    return ToxicityClassifier.fit(
        documents_df, create_df(spark, labels, LABELS_SCHEMA), CATEGORIES
    )


def test_classifies_held_out_documents(spark):
    documents_df, labels_df = (
        read_table(spark, get_data_dir("sf0.1"), t) for t in ("documents", "labels")
    )
    model = ToxicityClassifier.fit(
        documents_df, labels_df.filter(~in_fold(1, 3)), ["toxic"]
    )
    scored_df = model.score(
        documents_df.join(labels_df.filter(in_fold(1, 3)), "doc_id")
    )
    y_true, y_score = np.array(
        collect_sorted_rows(scored_df.selectExpr("toxic", "toxicity.toxic AS score"))
    ).T
    assert (
        np.mean(y_score[y_true == 1] >= 0.5) > 0.9
        and np.mean(y_score[y_true == 0] < 0.5) > 0.99
    )


def test_detects_rare_words_in_large_toxic_vocabulary(spark):
    # The toxic vocabulary is synthetic: thousands of common words and one rarer word.
    texts = (
        [random_text(n % 30, 100) for n in range(600)]
        + ["blorf"] * 10
        + ["kind words"] * 3000
    )
    labels = [(n, int(n < 610)) for n in range(len(texts))]
    labels = create_df(spark, labels, "doc_id long, toxic int")
    model = ToxicityClassifier.fit(make_corpus(spark, texts), labels, ["toxic"])
    scored_df = model.score(
        make_corpus(spark, ["You blorf!", random_text(0, 100), "kind words", ""])
    )
    predictions = [
        score >= 0.5
        for _, score in collect_sorted_rows(
            scored_df.select("doc_id", "toxicity.toxic")
        )
    ]
    assert predictions == [True, True, False, False]


def test_classifier_chain_learns_xor_using_earlier_label():
    matrix = np.random.default_rng(0).integers(0, 2, (2000, 2))
    and_labels = matrix.all(axis=1)
    xor_labels = matrix.sum(axis=1) == 1
    features = to_sparse_features(matrix)
    _, chain_probs = ClassifierChain.fit(
        features, np.column_stack([and_labels, xor_labels])
    ).probabilities(features)
    (baseline_probs,) = ClassifierChain.fit(
        features, xor_labels[:, None]
    ).probabilities(features)
    assert (
        np.mean((chain_probs > 0.5) == xor_labels) == 1
        and np.mean((baseline_probs > 0.5) == xor_labels) < 0.8
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    features = to_sparse_features(np.eye(200))
    labels = np.random.default_rng(0).integers(0, 2, 200)
    in_sample_probs = LinearModel.fit(features, labels, TrainingConfig()).probabilities(
        features
    )
    assert np.mean((in_sample_probs > 0.5) == labels) == 1
    assert (
        np.mean(
            (predict_out_of_fold(features, labels, TrainingConfig()) > 0.5) == labels
        )
        < 0.6
    )


def test_classifies_edge_case_rows(spark, classifier):
    rows = [(0, None), (1, ""), (2, "You BLORF!"), (2, "You BLORF!")]
    rows += [(3, f"{random_text(999, 200_000)} zap"), (None, "kind words")]
    scored_rows = collect_records(
        classifier.score(make_documents(spark, rows), output="score").orderBy("doc_id")
    )
    predictions = [
        [name for name, value in row["score"].items() if value >= 0.5]
        for row in scored_rows
    ]
    assert predictions == [
        [],
        [],
        [],
        ["insult", "toxic"],
        ["insult", "toxic"],
        ["threat", "toxic"],
    ]


def test_empty_tables(spark, classifier):
    assert classifier.score(make_corpus(spark, [])).collect() == []
    untrained_model = ToxicityClassifier.fit(
        make_corpus(spark, []), create_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert collect_sorted_rows(
        untrained_model.score(make_corpus(spark, ["word"])), "toxicity.*"
    ) == [(0.5, 0.5, 0.5)]
