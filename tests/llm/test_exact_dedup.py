import re

import pytest

from starmart.llm.exact_dedup import DigestIndex, text_digest
from starmart.llm.queries import exact_duplicates
from starmart.plain_sql import plain_sql
from tests.llm.corpus import make_corpus, make_documents
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    get_executed_plan,
    collect_sorted_rows,
)

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "index"), buckets=4)


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        exact_duplicates(spark, data_dir), plain_sql(exact_duplicates), data_dir
    )


@pytest.mark.parametrize("instalments", [1, 3])
def test_handles_edge_case_rows(spark, index, like_a_cluster, instalments):
    long_text = "word " * 400_000
    rows = [
        (9, "a b"),
        (2, "a \t\r\n b"),
        (3, "a b "),
        (4, "A b"),
        (5, None),
        (6, ""),
        (7, long_text),
    ]
    rows += [
        (8, long_text + "x"),
        (1, "twice"),
        (1, "twice"),
        (None, "a b"),
        (None, "no id"),
    ]
    assert collect_sorted_rows(
        index.add(make_documents(spark, rows), instalments=instalments),
        *DECISION_COLUMNS,
    ) == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (1, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 2, 3, False),
    ]


def test_keeps_document_from_earliest_delivery(spark, index, tmp_path):
    index.add(make_documents(spark, [(10, "old"), (11, "other")]))
    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex(spark, str(tmp_path / "index"))
    delivery_df = make_documents(spark, [(1, "old"), (2, "new"), (3, "new")])
    for _ in range(2):
        decisions = collect_sorted_rows(reopened.add(delivery_df), *DECISION_COLUMNS)
        assert decisions == [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        assert collect_sorted_rows(reopened.read(), "keep_id") == [(2,), (10,), (11,)]
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(spark, str(tmp_path / "index"), buckets=8)


def test_anti_join_does_not_shuffle_bucketed_index(spark, index):
    index.add(make_corpus(spark, ["a", "b"]))
    delivery_df = spark.range(5).selectExpr("string(id) AS text")
    plan = get_executed_plan(
        index.unseen(delivery_df.select(text_digest("text").alias("digest")))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_deduplicates_by_text_and_preserves_columns(spark, index):
    delivery_df = make_documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "c"), (None, "b")]
    )
    deduped_df = index.drop_copies(delivery_df)
    assert deduped_df.columns == delivery_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == [
        (None, "c", "mine"),
        (1, "a", "mine"),
        (2, "b", "mine"),
    ]


def test_skewed_duplicates_are_salted_and_reduced_before_shuffle(
    spark, index, like_a_cluster
):
    ids_df = spark.range(6000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 0, id) AS doc_id"
    )
    deduped_df = index.drop_copies(
        ids_df.selectExpr("doc_id", "string(doc_id) AS text")
    )
    plan = get_executed_plan(deduped_df)
    assert "_salt" in plan and re.search(r"row_number\(\), 1, Partial", plan)
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (0,),
        *((doc_id,) for doc_id in range(1, 6000, 2)),
    ]


def test_empty_delivery_is_noop(spark, index):
    assert index.add(make_corpus(spark, []), instalments=2).collect() == []
    assert index.read().count() == 0
