import re

import numpy as np

from starmart.llm.bloom import BloomFilter
from starmart.llm.decontamination import drop_contaminated, find_benchmark_items
from starmart.llm.queries import benchmark_contamination
from tests.llm.corpus import make_corpus, make_documents, random_text, sample_rows
from tests.support import get_data_dir, create_df, collect_records, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"

# Synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} walks {2} {5} to school and meets {1} there, while {6} rides a bike for {3} {5} before "
    "lunch. If {7} rests for {4} minutes, how much further than {8} has {9} come by then?"
)


def make_question(
    name_a="Ana", name_b="Ben", numbers=(3, 12, 20), unit="km", later=None
):
    later = later or [name_b, name_a, name_a, name_b]
    return QUESTION_TEMPLATE.format(name_a, name_b, *numbers, unit, *later)


def get_contamination_matches(spark, texts, items):
    result_df = find_benchmark_items(
        make_corpus(spark, texts), create_df(spark, items, ITEMS_SCHEMA), output="key"
    )
    return [
        [(item["item_id"], item["reparameterised"]) for item in row["key"]]
        for row in collect_records(result_df.orderBy("doc_id"))
    ]


def test_query_matches_substring_search(spark):
    def normalise(text):
        return " {} ".format(" ".join(re.findall(r"\w+", text.lower())))

    items = {row["item_id"]: normalise(row["text"]) for row in sample_rows("benchmark")}
    texts = {row["doc_id"]: normalise(row["text"]) for row in sample_rows("documents")}
    expected = [
        (doc_id, [item_id for item_id in items if items[item_id] in texts[doc_id]])
        for doc_id in texts
    ]
    result_df = benchmark_contamination(spark, get_data_dir("sf0.01"))
    assert any(item_ids for _, item_ids in expected)
    assert collect_sorted_rows(result_df, "doc_id", "item_ids") == sorted(expected)


def test_detects_consistent_substitutions_of_numbers_names_and_units(
    spark, like_a_cluster
):
    variant = make_question("Zoë", "Kim", ("7.5", "1,200", "ten"), "miles")
    cases = {
        f"{random_text(1, 40)} {make_question()} {random_text(2, 40)}": [(7, False)],
        make_question().upper().replace(" ", " | "): [(7, False)],
        variant: [(7, True)],
        make_question(numbers=(4, 5, 6)).lower(): [(7, True)],
        f"{variant} {make_question('Lea', 'Max', (1, 2, 3), 'm')}": [(7, True)],
        make_question(
            "Zoë", "Kim", (1, 2, 4), "m", later=["Lea", "Max", "Noa", "Ola"]
        ): [],
        make_question("Kim", "Kim", (5, 5, 5), "m"): [],
        "Ana walks 3 km to school and meets a friend.": [],
        random_text(3, 200): [],
    }
    assert get_contamination_matches(
        spark, list(cases), [(7, make_question())]
    ) == list(cases.values())


def test_parameter_heavy_questions_match_with_full_coverage(spark):
    def format_range(start, count):
        return ", ".join(map(str, range(start, start + count)))

    # Synthetic questions, each paired with a variant that uses different values.
    format_race = (
        "{} ran {} in {} minutes and {} ran {} in {} minutes. Who is faster?".format
    )
    pairs = [
        (
            format_race("Tom", "5 km", 30, "Ann", "8 km", 45),
            format_race("Max", "7 miles", 50, "Eva", "9 miles", 65),
        ),
        (
            f"The mean of {format_range(1, 40)} is what?",
            f"The mean of {format_range(101, 40)} is what?",
        ),
        (
            f"Find the largest among {format_range(1, 30)}",
            f"Find the largest among {format_range(51, 30)}",
        ),
        (
            f"{format_range(1, 30)}: which term is next?",
            f"{format_range(51, 30)}: which term is next?",
        ),
        (f"Add {format_range(1, 9)} and 10", f"Add {format_range(21, 9)} and 30"),
        ("Tom swam 5 km in 30 minutes", "Eva swam 2 miles in 3 hours"),
    ]
    items = [
        *(item for item, _ in pairs),
        format_range(1, 12),
        "Name The Largest Moon Of Jupiter",
    ]
    clean = [
        format_race("Max", "7 miles", 7, "Max", "7 miles", 7),
        f"{random_text(3, 9)} {format_range(200, 5000)}",
    ]
    clean += [
        f"Rooms {format_range(21, 9)} and 30",
        "Visit the National Gallery of London",
    ]
    contaminated = [
        text
        for _, variant in pairs
        for text in (variant, f"{random_text(1, 9)} {variant} {random_text(2, 9)}")
    ]
    benchmark_df = create_df(spark, enumerate(items), ITEMS_SCHEMA)
    result_df = find_benchmark_items(
        make_corpus(spark, contaminated + clean), benchmark_df
    ).orderBy("doc_id")
    actual = [
        [tuple(match.values()) for match in row["benchmark_items"]]
        for row in collect_records(result_df)
    ]
    assert actual == [[(i // 2, 1.0, True)] for i in range(len(contaminated))] + [
        []
    ] * len(clean)


def test_handles_edge_case_texts_and_items(spark):
    passage = random_text(1, 100)
    arithmetic = "12 + 15 + 17 + 19 + 23 + 29 + 31 + 37 + 41"
    items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, "name the largest moon of it"),
        (5, passage),
    ]
    items += [(5, passage), (None, passage), (6, arithmetic)]
    fragments = ["name the largest", "moon of it"]
    texts = [
        None,
        "",
        "too short",
        "Name the largest moon of it!",
        *fragments,
        arithmetic,
        "1 2 3 " * 5,
    ]
    texts += [f"{random_text(2, 200_000)} {passage}", " ".join(passage.split()[40:55])]
    passage_matches = [(None, False), (5, False)]
    expected = [
        [],
        [],
        [],
        [(4, False)],
        [],
        [],
        [(6, False)],
        [],
        passage_matches,
        passage_matches,
    ]
    assert get_contamination_matches(spark, texts, items) == expected


def test_drop_contaminated_filters_by_text_regardless_of_id(spark):
    docs = [
        (1, make_question()),
        (1, make_question()),
        (1, "clean"),
        (None, make_question()),
        (None, None),
    ]
    docs = make_documents(spark, docs)
    clean_df = drop_contaminated(
        docs, create_df(spark, [(1, make_question())], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text", "key") == [
        (None, None, "mine"),
        (1, "clean", "mine"),
    ]


def test_handles_empty_tables(spark):
    assert get_contamination_matches(spark, [], [(1, make_question())]) == []
    assert get_contamination_matches(spark, [make_question()], []) == [[]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.PCG64(0).random_raw(50_000).view(np.int64)
    members_df = create_df(
        spark, [(value,) for value in hashes[:1000].tolist()], "hash long"
    )
    matched_indices = BloomFilter.of(members_df).passing(hashes)
    assert (
        matched_indices[:1000].tolist() == list(range(1000))
        and len(matched_indices) < 1010
    )
