"""Tests for incremental delivery loads and sales held for late-arriving dimension members."""

import pytest

from starmart.operators.star import with_dimension_attributes
from starmart.plans.deliveries import load_delivery
from starmart.plans.facts import backfill_fact, merge_fact
from starmart.plans.held_sales import (
    union_loaded_and_held_sales,
    release_held_sales,
    with_missing_dimensions,
)
from starmart.plans.silver import to_silver
from starmart.plans.star_job import INCREMENTAL, REBUILD, run_star_job
from starmart.schema import DEALER, FACT_COLUMNS, PERIOD
from starmart.sources.dataset import STORED_SCHEMAS
from tests.small_star import create_small_dimensions
from tests.support import (
    day,
    failing_write,
    create_df,
    collect_sorted_rows,
    make_sale,
    write_file,
)

EARLY_BATCH = [make_sale(1, dealer_name="Old", ingested_at="2024-01-01")]
LATE_BATCH = [
    make_sale(2, dealer_name="New", revenue=7),
    make_sale(3, dealer_id=None, revenue=8),
]


def collect_sales(warehouse):
    fact_df = with_dimension_attributes(
        warehouse.fact.read_by_name(), warehouse.read_dimensions()
    )
    return collect_sorted_rows(fact_df, "revenue", "dealer_name")


def test_out_of_order_deliveries_load_once_without_rewriting_fact_files(
    spark, warehouse
):
    assert load_delivery(create_df(spark, LATE_BATCH), warehouse, "late")
    files_before = set(warehouse.fact.read().inputFiles())
    assert load_delivery(create_df(spark, EARLY_BATCH), warehouse, "early")
    assert not load_delivery(create_df(spark, LATE_BATCH), warehouse, "late")
    assert collect_sales(warehouse) == [(7, "New"), (8, None), (100, "New")]
    assert warehouse.sales.read().count() == 3
    assert files_before < set(warehouse.fact.read().inputFiles())


def test_stale_row_does_not_overwrite_name_from_full_load(spark, warehouse, tmp_path):
    run_star_job(write_file(tmp_path / "late.parquet", LATE_BATCH), warehouse)
    load_delivery(create_df(spark, EARLY_BATCH), warehouse, "early")
    assert collect_sales(warehouse) == [(7, "New"), (8, None), (100, "New")]


def test_retry_completes_delivery_after_failed_fact_write(spark, warehouse):
    with failing_write("fact_sales"):
        load_delivery(create_df(spark, LATE_BATCH), warehouse, "late")
    assert load_delivery(create_df(spark, LATE_BATCH), warehouse, "late")
    assert collect_sales(warehouse) == [(7, "New"), (8, None)]
    assert warehouse.sales.read().count() == 2


def test_delivery_after_merge_assigns_keys_above_orphan_fact_keys(
    spark, warehouse, tmp_path
):
    orphan_df = create_df(
        spark, [(500, 21, 31, 41, 1, 1, 1.0)], STORED_SCHEMAS["stored_fact"]
    )
    warehouse.copy_in(create_small_dimensions(spark), orphan_df)
    run_star_job(
        write_file(tmp_path / "early.parquet", EARLY_BATCH), warehouse, INCREMENTAL
    )
    for dealer_id in (7, 8):
        sales_df = create_df(spark, [make_sale(dealer_id=dealer_id, revenue=dealer_id)])
        load_delivery(sales_df, warehouse, f"from dealer {dealer_id}")
    actual = collect_sorted_rows(warehouse.fact.read_by_name(), "revenue", DEALER.key)
    assert actual == [(1, 500), (7, 501), (8, 502), (100, 11)]


@pytest.mark.parametrize("flag", [REBUILD, INCREMENTAL])
@pytest.mark.parametrize("included", [False, True])
def test_delivery_loaded_before_and_after_star_job_is_not_duplicated(
    spark, warehouse, tmp_path, flag, included
):
    load_delivery(create_df(spark, LATE_BATCH), warehouse, "late")
    raw_path = write_file(tmp_path / "raw.parquet", EARLY_BATCH + LATE_BATCH * included)
    run_star_job(raw_path, warehouse, flag)
    assert load_delivery(create_df(spark, LATE_BATCH), warehouse, "late") != included
    assert not load_delivery(create_df(spark, LATE_BATCH), warehouse, "late")
    assert collect_sorted_rows(spark.read.parquet(warehouse.sales.root), "sale_id") == [
        (1,),
        (2,),
        (3,),
    ]
    expected_dealer_sales = (
        [(107, "New")] if flag == INCREMENTAL else [(7, "New"), (100, "New")]
    )
    assert collect_sales(warehouse) == sorted([(8, None), *expected_dealer_sales])


def test_release_backfill_and_merge_can_run_in_sequence(spark, warehouse, tmp_path):
    run_star_job(
        write_file(tmp_path / "raw.parquet", [make_sale(1), make_sale(2, dealer_id=7)]),
        warehouse,
    )
    fact_table = warehouse.fact
    silver_df = warehouse.sales.read()
    dimensions = warehouse.read_dimensions()

    def hold_and_release_sale():
        held_df = to_silver(
            create_df(spark, [make_sale(3, dealer_id=7, date_id=None, revenue=3)])
        )
        warehouse.held_sales.append(
            with_missing_dimensions(held_df, create_small_dimensions(spark))
        )
        release_held_sales(warehouse.held_sales, fact_table, dimensions)

    hold_and_release_sale()
    march_range = day("2024-03-01"), day("2024-03-31")
    backfill_fact(
        silver_df,
        fact_table,
        dimensions,
        *march_range,
        warehouse.silver_table("undated"),
    )
    merge_fact(silver_df, fact_table, dimensions)
    hold_and_release_sale()
    assert collect_sorted_rows(fact_table.read_by_name(), "revenue") == [
        (3,),
        (3,),
        (100,),
        (100,),
    ]
    assert fact_table.read().columns == [*FACT_COLUMNS, PERIOD]


@pytest.mark.parametrize(
    ("table", "write"),
    [("held", 1), ("fact_sales", 1), ("held", 2)],
    ids=["plan", "add", "clear"],
)
def test_held_sales_are_released_exactly_once_after_failure_at_any_step(
    spark, warehouse, table, write
):
    dimensions = create_small_dimensions(spark)

    def make_dimensions_with_dealers(*dealer_ids):
        rows = [(dealer_id, "New", dealer_id * 10) for dealer_id in dealer_ids]
        return {
            **dimensions,
            DEALER: create_df(spark, rows, STORED_SCHEMAS["stored_dim_dealer"]),
        }

    fact_table = warehouse.fact
    held_table = warehouse.silver_table("held")
    sales = [make_sale(dealer_id, dealer_id=dealer_id) for dealer_id in (7, 7, 8, 9)]
    held_table.append(
        with_missing_dimensions(to_silver(create_df(spark, sales)), dimensions)
    )
    with failing_write(table, write):
        release_held_sales(held_table, fact_table, make_dimensions_with_dealers(7))
    release_held_sales(held_table, fact_table, make_dimensions_with_dealers(7, 8))

    actual = collect_sorted_rows(
        union_loaded_and_held_sales(fact_table, held_table),
        "sale_id",
        DEALER.key,
        "waiting_for",
    )
    assert actual == [(7, 70, ""), (7, 70, ""), (8, 80, ""), (9, None, "dealer")]
    assert collect_sorted_rows(held_table.read(), "sale_id") == [(9,)]
