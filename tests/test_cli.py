import re
from pathlib import Path

import pytest

from starmart.cli import main
from starmart.operators.star import with_dimension_attributes
from starmart.plans.held_sales import with_missing_dimensions
from starmart.plans.silver import to_silver
from starmart.query_index import QUERIES
from starmart.schema import DEALER
from starmart.sources.dataset import STORED_SCHEMAS
from tests.awkward import INCREMENT_SCHEMA
from tests.small_star import create_small_dimensions
from tests.support import create_df, collect_sorted_rows, make_sale, write_file


@pytest.fixture
def starmart(warehouse):
    """Provide a function that runs a CLI command on the test warehouse and returns its exit code."""
    warehouse_options = {
        "--silver": warehouse.silver,
        "--gold": warehouse.gold,
        "--silver-schema": warehouse.silver_schema,
        "--gold-schema": warehouse.gold_schema,
    }
    return lambda *args: main(
        [*map(str, args), *(f"{k}={v}" for k, v in warehouse_options.items())]
    )


def collect_sales(warehouse):
    fact_df = with_dimension_attributes(
        warehouse.fact.read_by_name(), warehouse.read_dimensions()
    )
    return collect_sorted_rows(fact_df, "dealer_id", "revenue")


def test_loads_maintains_and_exports_star_schema(
    spark, starmart, warehouse, tmp_path, capsys
):
    first_path = write_file(tmp_path / "first.parquet", [make_sale(1)])
    second_path = write_file(
        tmp_path / "second.parquet", [make_sale(2, dealer_id=2, revenue=7)]
    )
    assert starmart("run", "--bronze", first_path) == 0
    assert starmart("add", "--bronze", second_path, "--name", "second", "--check") == 0
    for args in (["backfill", "2024-03-01", "2024-03-31"], ["repair"], ["register"]):
        assert starmart(*args) == 0
    for name, expected_count in (("integrity", 4), ("branch_ranking", 1)):
        assert starmart("report", name, "--output", tmp_path / name) == 0
        assert spark.read.parquet(str(tmp_path / name)).count() == expected_count
    assert collect_sales(warehouse) == [(1, 100), (2, 7)]
    assert warehouse.run_log.read().count() == 5

    capsys.readouterr()
    starmart("export", "--to", tmp_path / "wide")
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 2
    starmart("compact", "--keep-versions", 1)
    assert "fact_sales/load=0-" in capsys.readouterr().out

    starmart("restore", "fact_sales", 0)
    starmart("restore", "dim_dealer", 0)
    assert collect_sales(warehouse) == [(1, 100)]
    assert warehouse.dimension(DEALER).read_by_name().count() == 1


def test_imports_and_maintains_star_schema_with_different_names(
    spark, starmart, warehouse, tmp_path
):
    tables = {
        dimension.table: df for dimension, df in create_small_dimensions(spark).items()
    }
    tables["sold"] = create_df(
        spark, [(12, 21, 31, 41, 5, 1, 5.0)], STORED_SCHEMAS["stored_fact"]
    )
    for name, df in tables.items():
        external_df = df.toDF(*map(str.upper, df.columns)).withColumnRenamed(
            "DEALER_NAME", "Seller"
        )
        external_df.write.orc(str(tmp_path / name))
    options = ("--fact", "sold", "--format", "orc", "--rename", "Seller=dealer_name")
    assert starmart("adopt", "--source", tmp_path, *options) == 0
    assert collect_sales(warehouse) == [(1, 5)]
    assert warehouse.dimension(DEALER).read_by_name().columns == DEALER.columns

    held_df = to_silver(create_df(spark, [make_sale(date_id="2020-05-05")]))
    warehouse.held_sales.append(
        with_missing_dimensions(held_df, warehouse.read_dimensions())
    )
    assert starmart("release") == 0
    assert collect_sales(warehouse) == [(1, 5), (1, 100)]
    archive_options = (
        "--to",
        tmp_path / "archive",
        "--schema",
        f"{warehouse.gold_schema}_archive",
    )
    assert starmart("archive", "--before", "2021-01-01", *archive_options) == 0
    assert collect_sales(warehouse) == [(1, 5)]


def test_stream_loads_available_data_with_all_columns_and_stops(
    starmart, warehouse, tmp_path
):
    schema = INCREMENT_SCHEMA.replace("revenue", "amount")
    landing_dir = tmp_path / "landing"
    write_file(
        landing_dir / "first.parquet",
        [make_sale(amount=100, warranty_months=24)],
        schema,
    )
    options = ("--checkpoint", tmp_path / "progress", "--rename", "amount=revenue")
    for schema_options in ((), ("--schema", schema)):
        assert (
            starmart("stream", "--landing", landing_dir, *options, *schema_options) == 0
        )
    assert collect_sales(warehouse) == [(1, 100)]
    actual = collect_sorted_rows(
        warehouse.sales.read(), "channel", "unit_price", "warranty_months"
    )
    assert actual == [("showroom", 100.0, 24)]


def test_rejects_invalid_input_and_logs_reason(starmart, warehouse, tmp_path, caplog):
    invalid_file = write_file(
        tmp_path / "faulty.parquet", [make_sale(1), make_sale(2, units_sold=0)]
    )
    assert starmart("add", "--bronze", invalid_file, "--name", "faulty", "--check") == 1
    assert "zero_units in 1 of 2 rows" in caplog.text
    assert starmart("run", "--bronze", invalid_file, "--rename", "revenue=amount") == 1
    assert "lacks the columns ['revenue']" in caplog.text
    assert not warehouse.sales.exists()


def test_writes_query_result_to_new_directory(spark, awkward_folder, tmp_path):
    name = "units_by_year_branch"
    output = str(tmp_path / "report")
    assert main(["query", name, "--data", awkward_folder, "--output", output]) == 0
    expected = QUERIES[name](spark, awkward_folder)
    assert collect_sorted_rows(spark.read.parquet(output)) == collect_sorted_rows(
        expected
    )


def test_every_query_is_listed_and_documented_with_matching_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", docs_text, re.MULTILINE))
        == descriptions
    )
