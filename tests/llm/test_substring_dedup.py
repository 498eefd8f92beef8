import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.queries import repeated_passages
from starmart.llm.substring_dedup import BUCKET_BYTES, remove_repeats
from starmart.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import make_corpus, make_documents, random_text, sample_rows
from tests.support import get_data_dir, collect_records, collect_sorted_rows


def brute_force_substring_dedup(texts, min_bytes):
    """Yield the removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [doc[i : i + min_bytes] for i in range(len(doc) - min_bytes + 1)]
        for doc in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for content, doc_windows in zip(contents, windows):
        mask = bytearray(len(content))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[i : i + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(content, mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, min_bytes=200, **options):
    result = remove_repeats(make_corpus(spark, texts), min_bytes=min_bytes, **options)
    actual = [
        (row["removed"], row["remainder"])
        for row in collect_records(result.orderBy("doc_id"))
    ]
    assert actual == list(brute_force_substring_dedup(texts, min_bytes))


@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"]), min_size=1),
    st.integers(1, 70),
)
def test_suffixes_are_sorted(parts, depth):
    data = b"".join(parts)
    suffix_array = sort_suffixes(data, depth).tolist()
    prefixes = [data[i : i + depth].ljust(depth, b"\0") for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


def test_suffixes_are_sorted_across_chunks():
    rng = random.Random(1)
    data = b"".join(rng.choices([b"ab" * 20, b"a" * 33, b"c"], k=4000))
    prefixes = [data[i : i + 200] for i in sort_suffixes(data, 200).tolist()]
    assert prefixes == sorted(prefixes)


def test_repeated_passages_matches_brute_force(spark):
    rows = sample_rows("documents", "sf0.001")
    expected = [
        (
            row["doc_id"],
            size,
            size - len(remainder),
            len(spans),
            sha256(remainder).hexdigest(),
        )
        for row, (spans, remainder) in zip(
            rows, brute_force_substring_dedup([row["text"] for row in rows], 200)
        )
        for size in [len(row["text"].encode())]
    ]
    assert collect_sorted_rows(
        repeated_passages(spark, get_data_dir("sf0.001"))
    ) == sorted(expected)


def test_edge_case_texts_match_brute_force(spark):
    at_threshold = random_text(1, 50)[:200]
    below_threshold = random_text(2, 50)[:199]
    split_text = random_text(3, 60)[:300]
    long_text = random_text(4, 25_000)
    cross_chunk_text = long_text[65_400:65_900]
    texts = [
        None,
        "",
        at_threshold,
        f"<{at_threshold}>",
        below_threshold,
        f"<{below_threshold}>",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "é" * 5000,
        "The " * 70 + "end",
        long_text,
        cross_chunk_text,
    ]
    texts += [
        f"{random_text(5, 50)}ä",
        f"{random_text(5, 50)}ö",
        f"{random_text(6, 40)}|{random_text(6, 40)}",
        "\n" * 150,
    ]
    assert_matches_brute_force(spark, [*texts, "\n" * 150])


@pytest.mark.parametrize("bucket_bytes", [BUCKET_BYTES, 1])
def test_removes_passage_shared_by_many_documents(spark, like_a_cluster, bucket_bytes):
    rng = random.Random(1)
    passage = random_text(0, 90)
    texts = [
        random_text(seed, 30)
        + passage[rng.randrange(250) : -rng.randrange(1, 250)]
        + str(seed)
        for seed in range(1, 80)
    ]
    assert_matches_brute_force(spark, texts + texts[:3] * 4, bucket_bytes=bucket_bytes)


@pytest.mark.parametrize("min_bytes", [1, 14])
def test_two_letter_alphabet_matches_brute_force(spark, min_bytes):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    assert_matches_brute_force(spark, [*texts, "cad"], min_bytes)


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (random_text(seed, 50) for seed in range(3))
    rows = [(1, text_a), (1, text_a), (1, text_b), (None, text_c), (None, None)]
    assert collect_sorted_rows(
        remove_repeats(make_documents(spark, rows, 5)), "doc_id", "remainder"
    ) == [
        (None, b""),
        (None, text_c.encode()),
        (1, b""),
        (1, b""),
        (1, text_b.encode()),
    ]


def test_empty_input(spark):
    assert remove_repeats(make_corpus(spark, [])).collect() == []
