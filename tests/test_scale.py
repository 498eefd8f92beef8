"""Tests for query plan properties that only matter at data volumes too large to test directly."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.learning.recommendations import recommend_models
from starmart.operators.star import prefilter_dimensions, with_surrogate_keys
from starmart.query_index import QUERIES
from starmart.schema import BRANCH, DEALER
from starmart.sources.scratch import materialize
from tests.support import (
    create_df,
    get_executed_plan,
    collect_sorted_rows,
    make_sale,
    settings,
)


def generate_dimension_members(spark, dimension, num_rows):
    columns = (f"id AS {dimension.natural_key}", f"id + 1 AS {dimension.key}")
    return materialize(spark.range(num_rows).selectExpr(*columns))


def get_max_partition_fraction(df, partition_expr):
    sizes = [
        size
        for _, size in collect_sorted_rows(
            df.select(partition_expr.alias("at")).groupBy("at").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def mostly_copies(spark):
    """Return a skewed DataFrame in which half of the rows share one dealer, branch and period."""
    cardinalities = {"dealer_id": 1009, "branch_id": 2003, "period": 7}
    exprs = (
        f"if(id % 2 = 0, 0, id % {cardinality}) AS {name}"
        for name, cardinality in cardinalities.items()
    )
    return spark.range(200_000, numPartitions=32).selectExpr(*exprs)


def test_duplicates_do_not_skew_chained_shuffle_joins(
    spark, like_a_cluster, mostly_copies
):
    dimensions = {
        dim: generate_dimension_members(spark, dim, 3000) for dim in (DEALER, BRANCH)
    }
    keyed_df = with_surrogate_keys(mostly_copies, dimensions)
    assert keyed_df.filter(f"{DEALER.key} = 1 AND {BRANCH.key} = 1").count() == 100_000
    # Reference both surrogate keys so the optimizer does not eliminate either join.
    partition_id = F.when(
        F.col(DEALER.key) + F.col(BRANCH.key) > 0, F.spark_partition_id()
    )
    assert get_max_partition_fraction(keyed_df, partition_id) < 0.25


def test_duplicates_in_one_partition_are_written_by_multiple_tasks(
    warehouse, mostly_copies
):
    table = warehouse.silver_table("copies", "period")
    with settings(
        table.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.replace(mostly_copies)
    duplicates_df = table.read().filter("dealer_id = 0 AND branch_id = 0")
    assert get_max_partition_fraction(duplicates_df, F.input_file_name()) <= 0.5


def test_small_delivery_does_not_shuffle_large_dimension(spark):
    dimensions = {DEALER: generate_dimension_members(spark, DEALER, 100_000)}
    sales_df = create_df(
        spark, [make_sale(dealer_id=dealer) for dealer in (None, -1, 7, 7)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        keyed_df = with_surrogate_keys(
            sales_df, prefilter_dimensions(sales_df, dimensions)
        )
        assert "BroadcastHashJoin" in get_executed_plan(keyed_df)
        assert collect_sorted_rows(keyed_df, DEALER.key) == [
            (None,),
            (None,),
            (8,),
            (8,),
        ]


def test_recommendation_partitions_stay_balanced_with_one_hash_shuffle(spark):
    columns = (
        "id % 1009 AS dealer_id",
        "concat('Make', id % 7, '-', id % 31) AS model_id",
        "timestamp'2024-03-05' AS ingested_at",
    )
    recommendations_df = recommend_models(spark.range(5000).selectExpr(*columns))
    assert get_max_partition_fraction(recommendations_df, F.spark_partition_id()) < 0.25
    assert get_executed_plan(recommendations_df).count("Exchange hashpartitioning") == 1
    assert recommendations_df.count() == 1009 * 10


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("units_by_year_branch", {"sale_year", "branch_name", "units_sold"}),
        ("dealer_running_revenue", {"dealer_id", "date_id", "revenue"}),
        ("dealer_delivery_gaps", {"dealer_id", "ingested_at"}),
    ],
)
def test_reports_read_only_required_columns(spark, awkward_folder, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(QUERIES[name](spark, awkward_folder)),
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


def test_salting_preserves_column_pruning(spark, like_a_cluster, awkward_folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES["fact_change_feed"](spark, awkward_folder))
    assert "_salt" in plan and "remarks" not in plan and "dealer_name" not in plan
