import pytest
from pyspark.sql import functions as F

from starmart.operators.lookup import fits_broadcast, lookup, lookup_each
from tests.support import create_df, get_executed_plan, collect_sorted_rows, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half the rows are duplicates with key 1, a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 4 = 1 THEN NULL ELSE int(id % 301) END AS key"
    return spark.range(8000, numPartitions=8).selectExpr(key_expr)


@pytest.fixture
def table(spark):
    rows = [
        (None, "none"),
        (1, "second"),
        (2**40, "wide"),
        *((k, f"v{k}") for k in range(200)),
    ]
    return create_df(spark, rows, "key bigint, value string")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(
    like_a_cluster, skewed, table, how, null_safe
):
    join_condition = (
        skewed.key.eqNullSafe(table.key) if null_safe else skewed.key == table.key
    )
    expected_df = skewed.join(table, join_condition, how).drop(table.key)
    assert collect_sorted_rows(
        lookup(skewed, table, "key", how, null_safe=null_safe)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("hot_key", [1, None])
def test_hot_key_rows_are_distributed_across_partitions(
    like_a_cluster, skewed, table, hot_key
):
    joined_df = lookup(skewed, table, "key").withColumn("task", F.spark_partition_id())
    assert (
        len(
            {
                partition_id
                for key, _, partition_id in collect_sorted_rows(joined_df)
                if key == hot_key
            }
        )
        >= 4
    )


def test_only_tables_within_the_threshold_are_broadcast(spark, skewed, table):
    assert "BroadcastHashJoin" in get_executed_plan(lookup(skewed, table, "key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert not fits_broadcast(table)
        assert "Broadcast" not in get_executed_plan(lookup(skewed, table, "key"))


def test_lookup_each_combines_broadcast_and_shuffle_joins(spark, skewed, table):
    input_df = skewed.selectExpr("key", "key % 2 AS parity")
    small_df = create_df(spark, [(0, "even"), (1, "odd")], "parity int, word string")
    expected_df = input_df.join(table, "key", "left").join(small_df, "parity", "left")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = lookup_each(input_df, {"parity": small_df, "key": table})
        assert get_executed_plan(joined_df).count("BroadcastHashJoin") == 1
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            expected_df, *joined_df.columns
        )
