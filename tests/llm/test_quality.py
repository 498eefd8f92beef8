import numpy as np
import pytest

from starmart.llm.additive_model import AdditiveModel, BoostingConfig
from starmart.llm.quality import QualityClassifier, compute_quality_features
from starmart.llm.queries import quality_scores
from starmart.llm.training import labelled_sample
from tests.llm.corpus import make_corpus, make_documents, random_text, sample_rows
from tests.support import get_data_dir, create_df, collect_records, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def classifier(spark):
    # Corrupt the texts with even IDs to create low-quality examples.
    texts = [
        random_text(n, 40) if n % 2 else random_text(n, 40).replace(" ", "$$ ")
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (60, 1),
        (99, 0),
    ]
    return QualityClassifier.fit(
        make_corpus(spark, [*texts, None]), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_held_out_documents(spark):
    labels = {row["doc_id"]: row["quality"] for row in sample_rows("labels")}
    rows = collect_records(quality_scores(spark, get_data_dir("sf0.01")))
    assert len(rows) == len(sample_rows("documents"))
    for label in (0, 1):
        class_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert (
            len(class_rows) > 10
            and np.mean([row["predicted"] == label for row in class_rows]) > 0.9
        )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def fit_and_evaluate(pairs):
        model = AdditiveModel.fit(
            features[:3000], labels[:3000], BoostingConfig(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.terms[-1].features == (1, 3) and accuracy > 0.97
    assert fit_and_evaluate(pairs=0)[1] < 0.6


def test_quality_features_match_hand_computed_values():
    features = compute_quality_features(["before", "Go go go go.\n## 12\n## 12", ""])
    expected = {
        "letters": 8 / 24,
        "capitals": 1 / 8,
        "digits": 4 / 24,
        "symbols": 4 / 24,
        "doubled_marks": 2 / 24,
        "finished_lines": 1 / 3,
        "non_words": 4 / 8,
        "stutters": 1 / 8,
        "commonest_word": 2 / 8,
        "repeated_words": 3 / 8,
        "repeated_lines": 1 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)
    assert {values[2] for values in features.values()} == {0}


def test_handles_edge_case_rows(spark, classifier):
    corrupt_text = random_text(100, 50).replace(" ", "$$ ")
    rows = [
        (1, None),
        (2, ""),
        (3, corrupt_text),
        (3, corrupt_text),
        (None, random_text(101, 200_000)),
    ]
    scored = collect_sorted_rows(
        classifier.score(make_documents(spark, rows)), "doc_id", "score"
    )
    long_score, null_score, empty_score, corrupt_score, duplicate_score = (
        score for _, score in scored
    )
    assert (
        0 < null_score == empty_score < 1
        and corrupt_score == duplicate_score < 0.5 < long_score
    )
    assert next(iter(classifier.explain(corrupt_text).values())) < 0
    assert classifier.score(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "least", "most"), [([], 0.5, 0.5), ([(0, 1)], 0.7, 1)]
)
def test_fit_handles_no_labels_or_single_class(spark, labels, least, most):
    docs_df = make_corpus(spark, ["some text"])
    model = QualityClassifier.fit(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    ((score,),) = collect_sorted_rows(model.score(docs_df), "score")
    assert least <= score <= most


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = create_df(
        spark, [(n, 0) for n in range(50)] + [(n, 1) for n in range(50)], LABELS_SCHEMA
    )
    single_partition, multi_partition = (
        collect_sorted_rows(
            labelled_sample(docs_df, labels_df, ["quality"], "doc_id", "text", 10),
            "text",
            "labels",
        )
        for docs_df in (
            make_corpus(spark, list(map(str, range(50))), num_partitions)
            for num_partitions in (1, 5)
        )
    )
    assert (
        single_partition == multi_partition
        and [labels for _, labels in single_partition] == [[1]] * 10
    )
