import math
import os
from collections import Counter
from itertools import permutations

import pytest
from sentencepiece import SentencePieceProcessor

from starmart.llm.piece_vocabulary import Vocabulary
from starmart.llm.pieces import decode, encode_texts, sample_encodings
from starmart.llm.queries import default_vocabulary, sampled_segmentations
from tests.llm.corpus import make_corpus, make_documents, random_text, sample_rows
from tests.support import get_data_dir, create_df, collect_records, collect_sorted_rows

# Synthetic vocabulary, small enough to enumerate every segmentation.
SCORES = {
    " ": -2.0,
    "a": -1.0,
    "b": -1.5,
    " a": -2.5,
    "ab": -2.0,
    "ba": -3.0,
    " b": -3.0,
}
PIECES = list(SCORES)
TEXT = "aba b"


@pytest.fixture(scope="module")
def tiny():
    pieces = [piece.encode() for piece in PIECES] + [
        bytes([byte]) for byte in range(256)
    ]
    byte_ids = range(len(PIECES), len(pieces))
    return Vocabulary(
        pieces, [*SCORES.values(), *[-9] * 256], range(len(PIECES)), byte_ids
    )


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return SentencePieceProcessor(model_file=path)


def segmentations(text):
    if not text:
        yield ()
    for piece in filter(text.startswith, PIECES):
        yield from (
            (PIECES.index(piece), *rest) for rest in segmentations(text[len(piece) :])
        )


def probabilities(alpha=1.0):
    weights = {
        ids: math.exp(alpha * sum(SCORES[PIECES[piece_id]] for piece_id in ids))
        for ids in segmentations(f" {TEXT}")
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def sample_segmentations(vocabulary, k, num_trials, alpha=1.0):
    return encode_texts(vocabulary, [TEXT] * num_trials, range(num_trials), k, alpha)[
        "samples"
    ].to_pylist()


@pytest.mark.parametrize("alpha", [1.0, 0.3])
def test_large_k_returns_each_segmentation_once_with_exact_probability(tiny, alpha):
    for samples in sample_segmentations(tiny, 100, 20, alpha):
        actual = {
            tuple(sample["ids"]): math.exp(sample["log_prob"]) for sample in samples
        }
        assert len(actual) == len(samples) and actual == pytest.approx(
            probabilities(alpha)
        )
        assert {sample["log_inclusion"] for sample in samples} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_weights(tiny):
    exact_probs, num_trials = probabilities(), 8000
    expected = Counter()
    observed = Counter()
    estimated_probs = Counter()
    for permutation in permutations(exact_probs, 3):
        a, b, c = (exact_probs[ids] for ids in permutation)
        for rank, ids in enumerate(permutation):
            expected[rank, ids] += a * b / (1 - a) * c / (1 - a - b)
    for samples in sample_segmentations(tiny, 3, num_trials):
        for rank, sample in enumerate(samples):
            ids = tuple(sample["ids"])
            observed[rank, ids] += 1 / num_trials
            estimated_probs[ids] += (
                math.exp(sample["log_prob"] - sample["log_inclusion"]) / num_trials
            )
    assert dict(observed) == pytest.approx(dict(expected), abs=0.015)
    assert dict(estimated_probs) == pytest.approx(exact_probs, abs=0.015)


def test_query_samples_decode_to_original_text(spark, library):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents", "sf0.001")}
    rows = collect_records(sampled_segmentations(spark, get_data_dir("sf0.001")))
    assert len(rows) == len(texts)
    for row in rows:
        text, encodings = texts[row["doc_id"]], {
            tuple(sample["ids"]) for sample in row["samples"]
        }
        assert row["round_trip"] and {
            library.decode(list(ids)) for ids in encodings
        } == {text}
        assert len(encodings) == len(row["samples"]) and (
            len(encodings) == 3 or len(text) < 5
        )


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "\n",
        "  a  b\t\r\n",
        "▁ <s> <0x41>",
        "漢字🙂𐍈é\0",
        "a" * 3000,
    ]
    texts += [" " * 100, random_text(1, 120_000)]
    encoded_df = sample_encodings(make_corpus(spark, texts), vocabulary, output="key")
    samples_df = encoded_df.selectExpr(
        "doc_id", "key.round_trip", "inline(key.samples)"
    )
    decoded = collect_sorted_rows(
        decode(samples_df, vocabulary), "doc_id", "decoded", "round_trip"
    )
    assert set(decoded) == {
        (doc_id, text or "", True) for doc_id, text in enumerate(texts)
    }


def test_sampling_depends_only_on_seed_key_and_text(spark, vocabulary):
    def collect_samples(rows, num_partitions, seed=0):
        encoded_df = sample_encodings(
            make_documents(spark, rows, num_partitions), vocabulary, seed=seed
        )
        return {
            (row["doc_id"], str(row["encoded"])) for row in collect_records(encoded_df)
        }

    text = random_text(1, 40)
    rows = [(1, text), (1, text), (2, text), (None, text)]
    baseline = collect_samples(rows, 4)
    assert len(baseline) == len({samples for _, samples in baseline}) == 3
    assert baseline < collect_samples([(3, random_text(2, 500)), *rows], 1)
    assert not baseline & collect_samples(rows, 1, seed=1)


def test_decode_matches_sentencepiece_and_handles_invalid_ids(
    spark, vocabulary, library
):
    sequences = [
        library.encode(" Hello,\nwörld 🙂", add_bos=True, add_eos=True),
        [],
        None,
    ]
    sequences += [[5000, 99_999, -1, None], [library.piece_to_id("<0xFF>")]]
    sequences_df = create_df(spark, enumerate(sequences), "row int, ids array<int>")
    assert [
        text
        for _, text in collect_sorted_rows(
            decode(sequences_df, vocabulary), "row", "decoded"
        )
    ] == [
        " Hello,\nwörld 🙂",
        "",
        None,
        library.decode([5000, 0, 0, 0]),
        "�",
    ]


def test_handles_empty_corpus_and_empty_texts(spark, vocabulary):
    assert sample_encodings(make_corpus(spark, []), vocabulary).collect() == []
    samples = encode_texts(vocabulary, [""], [1], 3, 1.0)["samples"].to_pylist()
    assert samples == [[{"ids": [], "log_prob": 0, "log_inclusion": 0}]]
