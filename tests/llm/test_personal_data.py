"""Tests for PII detection. All addresses, numbers and identifiers are synthetic."""

import random
import re
from hashlib import sha256

from starmart.llm.personal_data import BootstrapConfig, find_personal_data
from starmart.llm.queries import personal_data_spans
from tests.llm.corpus import make_corpus, make_documents, random_text, sample_rows
from tests.support import (
    get_data_dir,
    get_executed_plan,
    collect_records,
    collect_sorted_rows,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 13 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def by_plain_rules(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_detected_spans(spark, texts, **options):
    result_df = find_personal_data(
        make_corpus(spark, texts), "text", "spans", BootstrapConfig(**options)
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        for row in collect_records(result_df.orderBy("doc_id"))
    ]


def get_detected_identifiers(spark, texts, **options):
    detections = zip(texts, get_detected_spans(spark, texts, **options))
    return {
        text[start:end]
        for text, spans in detections
        for kind, start, end in spans
        if kind == "identifier"
    }


def test_query_matches_reference_rules_without_python_udfs(spark):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    result_df = personal_data_spans(spark, get_data_dir("sf0.01"))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
    rows = collect_records(result_df)
    assert len(rows) == len(texts)
    for row in rows:
        spans = by_plain_rules(texts[row["doc_id"]])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == sha256(serialised.encode()).hexdigest()
        assert row["spans"].startswith(serialised)
        assert all(
            row[f"n_{kind}"] == serialised.count(kind) for kind in REFERENCE_RULES
        )


def test_fuzzed_texts_match_reference_rules(spark, like_a_cluster):
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "_",
        "-",
        " ",
        "+",
        "1",
        "256",
        "007",
        "1.2",
        "(",
        "🙂",
        "é",
    ]
    fragments += [
        "\n",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "x@example.org",
        "192.0.2.1",
    ]
    rng = random.Random(1)
    texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(400))]
    rule_spans = [
        [span for span in spans if span[0] in REFERENCE_RULES]
        for spans in get_detected_spans(spark, texts)
    ]
    assert rule_spans == list(map(by_plain_rules, texts))


def test_long_inputs_run_in_linear_time_without_stack_overflow(spark):
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " 1",
        "a@b" + ".c" * 100_000,
    ]
    texts += ["a@b.c " * 20_000]
    assert list(map(len, get_detected_spans(spark, texts))) == [0, 0, 0, 1, 20_000]


def test_bootstrapping_discovers_new_formats_on_each_pass(spark):
    handles = [f"user_{number}x" for number in range(12)]
    texts = [f"{random_text(n, 3)} reach me at p{n}@example.org" for n in range(400)]
    texts += [f"{random_text(1, 2)} reach me at {handle}" for handle in handles]
    texts += [f"my login: {handle}" for handle in [*handles, "kim-1984"]]
    texts += [f"see release v1.{number}.0-rc" for number in range(20)]
    texts += ["see release 192.0.2.1"] * 200
    assert get_detected_identifiers(spark, texts, max_passes=1) == set(handles)
    assert get_detected_identifiers(spark, texts) == {*handles, "kim-1984"}


def test_known_identifiers_seed_bootstrapping(spark):
    badges = [f"EMP-{number:04}" for number in range(10)]
    texts = [f"badge {badge}." for badge in badges]
    assert get_detected_identifiers(
        spark, [*texts, "part XYZ-0001"], known=badges[:9]
    ) == set(badges)


def test_handles_duplicates_null_ids_and_empty_corpus(spark):
    docs_df = make_documents(
        spark, [(1, "a@b.c"), (1, "a@b.c"), (1, "none"), (None, " a@b.c")]
    )
    result_df = find_personal_data(docs_df).selectExpr(
        "doc_id", "personal_data.start", "key"
    )
    assert collect_sorted_rows(result_df) == [
        (None, [1], "mine"),
        (1, [], "mine"),
        *[(1, [0], "mine")] * 2,
    ]
    assert get_detected_spans(spark, []) == []
