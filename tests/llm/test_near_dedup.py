import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import near_dedup
from starmart.llm.minhash import MinHash
from starmart.llm.near_dedup import (
    TILE_BYTES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from starmart.llm.queries import near_duplicates
from starmart.llm.stars import find_components
from tests.llm.corpus import (
    make_corpus,
    make_documents,
    replace_words,
    random_text,
    sample_rows,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def reference_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_dedup(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    labels = reference_component_labels(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in sorted(shingle_sets)
    ]


def test_query_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents", "sf0.001")}
    assert collect_sorted_rows(
        near_duplicates(spark, get_data_dir("sf0.001"))
    ) == brute_force_near_dedup(texts)


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES, 10_000])
def test_documents_near_similarity_threshold_match_brute_force(
    spark, like_a_cluster, tile_bytes
):
    rng = random.Random(1)
    base_text = random_text(1, 90)
    texts = [
        replace_words(base_text, *rng.sample(range(90), rng.randint(1, 4)))
        for _ in range(120)
    ]
    texts += [texts[5]] * 20 + [random_text(seed, 30) for seed in range(2, 9)]
    expected = brute_force_near_dedup(dict(enumerate(texts)))
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    assert (
        collect_sorted_rows(
            near_duplicate_groups(make_corpus(spark, texts), tile_bytes=tile_bytes)
        )
        == expected
    )


def test_shared_boilerplate_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_links = near_dedup._links

    def links_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    texts = [f"{random_text(0, 40)} {random_text(seed, 16)}" for seed in range(1, 300)]
    texts.append(replace_words(texts[7], 55))
    actual = collect_sorted_rows(
        near_duplicate_groups(make_corpus(spark, texts), tile_bytes=20_000)
    )
    assert (
        actual == brute_force_near_dedup(dict(enumerate(texts))) and actual[-1][2] == 7
    )
    assert tile_row_counts[1] < len(texts) / 4


def test_edge_case_texts_match_brute_force(spark):
    long_text = random_text(1, 150_000)
    at_threshold = ["a b c d e f g h", "a b c d e f g"]
    below_threshold = ["k l m n o p q", "k l m n o p"]
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "one two",
        "É",
        "é",
        "x y",
        "x y",
        "\0",
    ]
    texts += [
        *at_threshold,
        *below_threshold,
        "la " * 5,
        "la " * 500,
        long_text,
        replace_words(long_text, 149_999),
    ]
    expected = brute_force_near_dedup(dict(enumerate(texts)))
    assert [row[2] for row in expected[12:16]] == [12, 12, 14, 15]
    assert (
        collect_sorted_rows(near_duplicate_groups(make_corpus(spark, texts)))
        == expected
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text = random_text(1, 60)
    docs_df = make_documents(
        spark,
        [(1, text), (1, text), (2, replace_words(text, 0)), (2, text), (None, text)],
    )
    assert collect_sorted_rows(
        near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_empty_texts(spark, texts):
    expected = brute_force_near_dedup(dict(enumerate(texts)))
    assert (
        collect_sorted_rows(near_duplicate_groups(make_corpus(spark, texts)))
        == expected
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(bands=500)
    text = random_text(1, 400)
    edited_text = replace_words(text, *range(10, 400, 40))
    signature_a, signature_b = minhash.signatures(
        minhash.hashed_sets([text.encode(), edited_text.encode()])
    )
    jaccard = len(shingles(text) & shingles(edited_text)) / len(
        shingles(text) | shingles(edited_text)
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(jaccard, abs=0.04)


def test_finds_connected_components_in_path_and_star_graphs(spark):
    rng = random.Random(2)
    path_nodes = rng.sample(range(100), 100)
    edges = list(zip(path_nodes, path_nodes[1:])) + [
        (999, leaf) for leaf in range(200, 300)
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    labels = reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_components(
        create_df(spark, [*edges, (None, 5), (7, 7)], "one long, other long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )
