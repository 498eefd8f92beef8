from dataclasses import replace

import pytest

from starmart.operators.star import with_dimension_attributes
from starmart.plans.star_job import INCREMENTAL, JobStopped, run_star_job, stop_after
from starmart.schema import DATE, DEALER, FACT_COLUMNS
from starmart.sources.dataset import STORED_SCHEMAS
from starmart.sources.schemas import SchemaError
from tests.support import create_df, collect_sorted_rows, make_sale, write_file

SALES = [
    make_sale(1),
    make_sale(1),
    make_sale(2, dealer_id=2, model_id="Beta-1"),
    make_sale(3, branch_id=None),
]


@pytest.fixture
def bronze(spark, tmp_path):
    write_file(tmp_path / "raw" / "first.parquet", SALES)
    return str(tmp_path / "raw")


def collect_warehouse_tables(warehouse):
    tables = warehouse.star_tables().items()
    return {
        name: collect_sorted_rows(table.read_by_name())
        for name, table in tables
        if table.exists()
    }


def test_interrupted_job_resumes_from_files_without_catalog_state(warehouse, bronze):
    with pytest.raises(JobStopped):
        run_star_job(
            bronze, warehouse, side_by_side=False, after_step=stop_after("dim_branch")
        )
    partial_snapshot = collect_warehouse_tables(warehouse)
    assert list(partial_snapshot) == ["dim_model", "dim_branch"]

    new_warehouse = replace(warehouse, gold_schema=f"{warehouse.gold_schema}_again")
    steps = []
    run_star_job(bronze, new_warehouse, after_step=steps.append)
    final_snapshot = collect_warehouse_tables(new_warehouse)
    assert steps[0] == "silver" and steps[-1] == "fact_sales" and len(steps) == 6
    assert all(final_snapshot[name] == rows for name, rows in partial_snapshot.items())
    assert len(final_snapshot["fact_sales"]) == len(SALES)
    assert warehouse.sales.current.number == 0


def test_restart_rebuilds_silver_when_raw_file_is_replaced(warehouse, bronze, tmp_path):
    with pytest.raises(JobStopped):
        run_star_job(bronze, warehouse, after_step=stop_after("dim_dealer"))
    write_file(
        tmp_path / "raw" / "first.parquet",
        [make_sale(dealer_id=9, dealer_name="Mended")],
    )
    run_star_job(bronze, warehouse)
    fact_df = with_dimension_attributes(
        warehouse.fact.read_by_name(), warehouse.read_dimensions()
    )
    assert collect_sorted_rows(fact_df, "dealer_name") == [("Mended",)]


def test_each_full_load_overwrites_silver_and_fact_tables(warehouse, bronze):
    for _ in range(2):
        run_star_job(bronze, warehouse)
    assert warehouse.sales.current.number == warehouse.fact.current.number == 1
    spark = warehouse.spark
    assert spark.read.parquet(f"{warehouse.silver}/sales").count() == len(SALES)
    fact_df = spark.table(f"{warehouse.gold_schema}.fact_sales")
    assert fact_df.count() == len(SALES) and fact_df.columns == list(FACT_COLUMNS)
    tables_df = spark.sql(f"SHOW TABLES IN {warehouse.gold_schema}").filter(
        "NOT isTemporary"
    )
    assert {name for (name,) in collect_sorted_rows(tables_df, "tableName")} == set(
        warehouse.star_tables()
    )


@pytest.mark.parametrize("step", ["dim_branch", "fact_sales"])
def test_run_log_after_restart_matches_uninterrupted_run(warehouse, bronze, step):
    options = {"run_log": warehouse.run_log, "side_by_side": False}
    with pytest.raises(JobStopped):
        run_star_job(bronze, warehouse, after_step=stop_after(step), **options)
    run_star_job(bronze, warehouse, **options)
    expected_added = {
        "dim_branch": 1,
        "dim_date": 1,
        "dim_dealer": 2,
        "dim_model": 2,
        "fact_sales": None,
    }
    assert collect_sorted_rows(warehouse.run_log.read(), "table_name", "added") == list(
        expected_added.items()
    )


def test_incremental_run_preserves_surrogate_keys_from_unversioned_parquet(
    spark, warehouse, bronze
):
    dealers = [(2, "Ash Motors", 60_129_542_148), (5, "Gone", 7)]
    existing_df = create_df(spark, dealers, STORED_SCHEMAS["stored_dim_dealer"])
    existing_df.write.parquet(f"{warehouse.gold}/dim_dealer")
    run_star_job(bronze, warehouse, INCREMENTAL)
    assert collect_warehouse_tables(warehouse)[DEALER.table] == [
        (1, "Ash Motors", 60_129_542_149),
        *dealers,
    ]


def test_merge_rewrites_only_partitions_changed_in_source_or_target(
    warehouse, bronze, tmp_path
):
    write_file(tmp_path / "raw" / "old.parquet", [make_sale(8, date_id="2021-01-01")])
    write_file(
        tmp_path / "raw" / "changing.parquet", [make_sale(9, date_id="2020-01-01")]
    )
    run_star_job(bronze, warehouse, INCREMENTAL)
    fact = warehouse.fact
    fact.replace_partitions(fact.read().limit(0), [20211])
    write_file(
        tmp_path / "raw" / "changing.parquet",
        [make_sale(9, date_id="2020-01-01", revenue=5)],
    )
    run_star_job(bronze, warehouse, INCREMENTAL)
    assert fact.unchanged_partitions(since=0) == {20241}
    assert collect_sorted_rows(fact.read(partitions=[20201, 20211]), "revenue") == [
        (5,),
        (100,),
    ]


def test_incremental_run_is_idempotent_and_does_not_reuse_orphan_keys(
    spark, warehouse, bronze
):
    orphan_row = (500, None, None, None, 9, 9, 1.0)
    empty_dates_df = create_df(spark, [], STORED_SCHEMAS["stored_dim_date"])
    warehouse.copy_in(
        {DATE: empty_dates_df},
        create_df(spark, [orphan_row], STORED_SCHEMAS["stored_fact"]),
    )
    run_star_job(bronze, warehouse, INCREMENTAL)
    first_snapshot = collect_warehouse_tables(warehouse)
    run_star_job(bronze, warehouse, INCREMENTAL)
    assert collect_warehouse_tables(warehouse) == first_snapshot
    assert [key for *_, key in first_snapshot[DEALER.table]] == [501, 502]
    assert collect_sorted_rows(warehouse.fact.read(), "revenue", "unit_price") == [
        (9, 1.0),
        (100, 100.0),
        (100, 100.0),
        (200, 100.0),
    ]


def test_loads_source_with_column_mapping_string_ids_and_no_ingestion_time(
    warehouse, tmp_path
):
    schema = (
        "Site string, SiteName string, Seller string, SellerName string, Car string, "
        "Day string, Units bigint, Amount bigint"
    )
    rows = [
        ("S1", name, "D1", "Ash", "Alfa-1", "DAY007", 2, 50)
        for name in ("North", "South")
    ]
    source_columns = [column.split()[0] for column in schema.split(", ")]
    target_columns = "branch_id branch_name dealer_id dealer_name model_id date_id units_sold revenue".split()
    path = write_file(tmp_path / "raw.parquet", rows, schema)
    run_star_job(path, warehouse, renames=dict(zip(source_columns, target_columns)))
    fact_df = with_dimension_attributes(
        warehouse.fact.read_by_name(), warehouse.read_dimensions()
    )
    assert (
        collect_sorted_rows(fact_df, "branch_name", "date_id", "unit_price")
        == [("South", "DAY007", 25.0)] * 2
    )


def test_invalid_input_fails_before_any_write(warehouse, bronze, tmp_path):
    with pytest.raises(SchemaError):
        run_star_job(
            write_file(tmp_path / "bad.parquet", [(1,)], "sale_id bigint"), warehouse
        )
    with pytest.raises(ValueError, match="incremental_flag"):
        run_star_job(bronze, warehouse, "yes")
    assert not warehouse.sales.exists() and not collect_warehouse_tables(warehouse)
