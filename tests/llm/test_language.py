import numpy as np
import pytest

from starmart.llm.language import LanguageModel, ChunkLikelihoods
from starmart.llm.queries import document_languages
from tests.llm.corpus import make_corpus, make_documents, random_text, sample_rows
from tests.support import (
    get_data_dir,
    create_df,
    collect_records,
    collect_sorted_rows,
    write_file,
)

# Three synthetic languages with different alphabets.
ALPHABETS = {"aa": "aeklmno", "bb": "aeprstu", "cc": "абвгде"}
LABELLED_SCHEMA = "text string, lang string"


def make_language_text(language, num_words, seed=0):
    return random_text(seed, num_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_language_text(language, 400, seed), language)
        for language in ALPHABETS
        for seed in (1, 2, 3)
    ]
    edge_cases = [(None, "aa"), ("", "bb"), ("unlabelled", None), ("unknown", "und")]
    return LanguageModel.fit(create_df(spark, rows + edge_cases, LABELLED_SCHEMA))


def get_language_predictions(spark, model, texts):
    result_df = model.identify(make_corpus(spark, texts), output="score").orderBy(
        "doc_id"
    )
    return [row["score"] for row in collect_records(result_df)]


def test_identifies_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    rows = collect_records(document_languages(spark, get_data_dir("sf0.01")))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # ID 6 is held out because its checksum is divisible by 5; ID 1 is not.
    rows = [
        (1, make_language_text("aa", 50), "aa"),
        (6, make_language_text("bb", 50), "bb"),
    ]
    write_file(tmp_path / "documents.parquet", rows, f"doc_id long, {LABELLED_SCHEMA}")
    actual = collect_sorted_rows(
        document_languages(spark, str(tmp_path)), "held_out", "lang_pred"
    )
    assert actual == [(False, "aa"), (True, "aa")]


def test_estimates_language_proportions_in_mixed_text(spark, model):
    mixed_text = " ".join(
        [
            make_language_text("bb", 300),
            make_language_text("cc", 100),
            make_language_text("aa", 600),
        ]
    )
    monolingual, multilingual = get_language_predictions(
        spark, model, [make_language_text("bb", 500).upper(), mixed_text]
    )
    assert monolingual == {
        "lang": "bb",
        "score": 1.0,
        "mixture": [{"lang": "bb", "share": 1.0}],
    }
    assert [component["lang"] for component in multilingual["mixture"]] == [
        "aa",
        "bb",
        "cc",
    ]
    assert [
        component["share"] for component in multilingual["mixture"]
    ] == pytest.approx([0.6, 0.3, 0.1], abs=0.02)


def test_proportions_maximise_likelihood_and_penalty_prunes_language():
    likelihoods = np.random.default_rng(0).random((2, 50)) ** 4
    chunks = ChunkLikelihoods(likelihoods, np.array([0, 50]))
    best_share = max(
        np.linspace(0, 1, 201), key=lambda p: np.log([p, 1 - p] @ likelihoods).sum()
    )
    assert chunks.select_shares(np.zeros(1))[0, 0] == pytest.approx(
        best_share, abs=0.01
    )
    assert sorted(chunks.select_shares(np.full(1, 1e6))[:, 0]) == [0, 1]


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        " 12 ?! €",
        "kol",
        "kol",
        make_language_text("cc", 200_000),
        "漢",
    ]
    *non_alphabetic, single_word, duplicate, long_doc, unseen_script = (
        get_language_predictions(spark, model, texts)
    )
    assert non_alphabetic == [{"lang": "und", "score": 0, "mixture": []}] * 3
    assert single_word == duplicate and (single_word["lang"], long_doc["lang"]) == (
        "aa",
        "cc",
    )
    assert unseen_script["score"] < 0.5


def test_breaks_ties_alphabetically(spark):
    tied_model = LanguageModel.fit(
        create_df(spark, [("same", "zz"), ("same", "yy")], LABELLED_SCHEMA)
    )
    (prediction,) = get_language_predictions(spark, tied_model, ["same"])
    assert (prediction["lang"], prediction["score"]) == ("yy", 0.5)


def test_drop_unidentified_filters_rows_and_preserves_columns(spark, model):
    mixed_text = " ".join(make_language_text(language, 100) for language in ALPHABETS)
    docs_df = make_documents(
        spark,
        [(None, make_language_text("aa", 30)), (1, None), (2, "123"), (3, mixed_text)],
    )
    identified_df = model.drop_unidentified(docs_df)
    assert identified_df.columns == docs_df.columns and collect_sorted_rows(
        identified_df, "doc_id", "score"
    ) == [(None, "mine")]


def test_handles_empty_tables(spark, model):
    assert get_language_predictions(spark, model, []) == []
    untrained = LanguageModel.fit(create_df(spark, [], LABELLED_SCHEMA))
    assert [
        prediction["lang"]
        for prediction in get_language_predictions(spark, untrained, ["word"])
    ] == ["und"]


def test_fit_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageModel.fit(
            create_df(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA), max_languages=1
        )
