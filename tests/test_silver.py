import logging

import pytest

from starmart.functions.sales import model_category
from starmart.plans.intake import ingest_text_delivery
from starmart.plans.silver import (
    REQUIRED_COLUMNS,
    add_delivery,
    add_validated_delivery,
    build_silver,
    cast_column,
    to_silver,
)
from starmart.schema import SALES_SCHEMA
from starmart.sources.bronze import read_deliveries
from starmart.sources.schemas import SchemaError
from tests.awkward import INCREMENT_SCHEMA, UNTYPED_SCHEMA
from tests.support import (
    create_df,
    collect_records,
    collect_sorted_rows,
    make_sale,
    write_file,
)


def test_model_category_is_prefix_before_first_ascii_hyphen(spark):
    categories = {
        "A-1-e": "A",
        "A": "A",
        "": "",
        "-1": "",
        " a-1": " a",
        "A–1": "A–1",
        None: None,
    }
    silver_df = to_silver(
        create_df(spark, [make_sale(model_id=model) for model in categories])
    )
    assert (
        dict(collect_sorted_rows(silver_df, "model_id", "model_category")) == categories
    )


def test_model_category_treats_custom_delimiter_as_literal(spark):
    sales_df = create_df(spark, [make_sale(model_id="AB.C")])
    assert collect_sorted_rows(sales_df.select(model_category(delimiter="."))) == [
        ("AB",)
    ]


def test_unit_price_preserves_sign_and_is_null_for_zero_or_null_units(spark):
    measures = [(100, 3), (-50, 2), (100, 0), (100, None), (None, 1)]
    rows = [
        make_sale(n, revenue=revenue, units_sold=units)
        for n, (revenue, units) in enumerate(measures)
    ]
    prices = dict(
        collect_sorted_rows(to_silver(create_df(spark, rows)), "sale_id", "unit_price")
    )
    assert list(prices.values()) == [100 / 3, -25.0, None, None, None]


def test_build_silver_overwrites_existing_data(spark, warehouse):
    build_silver(create_df(spark, [make_sale(1)]), warehouse.sales)
    rebuilt_df = build_silver(
        create_df(spark, [make_sale(2), make_sale(2)]), warehouse.sales
    )
    assert (
        collect_sorted_rows(rebuilt_df, "sale_id")
        == collect_sorted_rows(warehouse.sales.read(), "sale_id")
        == [(2,), (2,)]
    )


def test_schema_error_names_missing_column(spark, tmp_path):
    schema = SALES_SCHEMA.replace("model_id string, ", "")
    path = write_file(tmp_path / "raw" / "a.parquet", [make_sale()], schema)
    with pytest.raises(SchemaError, match=r"lacks the columns \['model_id'\]"):
        read_deliveries(spark, path, REQUIRED_COLUMNS)


def test_read_deliveries_merges_file_schemas(spark, tmp_path):
    write_file(tmp_path / "a.parquet", [make_sale(1)])
    extended_sale = make_sale(2, warranty_months=24, units_sold=3)
    write_file(tmp_path / "b.parquet", [extended_sale], INCREMENT_SCHEMA)
    sales_df = read_deliveries(spark, str(tmp_path))
    assert collect_sorted_rows(
        sales_df, "sale_id", "warranty_months", "units_sold"
    ) == [(1, None, 1), (2, 24, 3)]


def test_add_delivery_is_idempotent_and_append_only(spark, warehouse):
    silver = warehouse.sales
    add_delivery(create_df(spark, [make_sale(1)]), silver, "first")
    first_files = set(silver.read().inputFiles())
    second_df = create_df(spark, [make_sale(2, warranty_months=24)], INCREMENT_SCHEMA)
    assert add_delivery(second_df, silver, "second")
    assert not add_delivery(second_df, warehouse.sales, "second")
    assert collect_sorted_rows(silver.read(), "sale_id", "warranty_months") == [
        (1, None),
        (2, 24),
    ]
    assert first_files < set(silver.read().inputFiles())


@pytest.mark.parametrize(
    ("column", "data_type", "fits"),
    [
        ("units_sold", "string", False),
        ("units_sold", "bigint", False),
        ("revenue", "decimal(14,3)", False),
        ("revenue", "decimal(10,1)", True),
        ("dealer_id", "int", True),
    ],
)
def test_add_delivery_accepts_only_types_that_upcast_safely(
    spark, warehouse, column, data_type, fits
):
    silver = warehouse.sales
    sales_df = create_df(spark, [make_sale()])
    add_delivery(sales_df, silver, "first")
    if fits:
        add_delivery(cast_column(sales_df, column, data_type), silver, "second")
    else:
        with pytest.raises(SchemaError, match=column):
            add_delivery(cast_column(sales_df, column, data_type), silver, "second")
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(sales_df) * (
        2 if fits else 1
    )


def test_cast_column_logs_resulting_schema(spark, caplog):
    with caplog.at_level(logging.INFO, "starmart"):
        cast_column(create_df(spark, [make_sale()]), "units_sold", "string")
    assert "units_sold:string" in caplog.text and "revenue:decimal(14,2)" in caplog.text


def test_validated_delivery_quarantines_full_rows_and_is_idempotent(spark, warehouse):
    silver = warehouse.sales
    quarantine = warehouse.silver_table("quarantine")
    invalid_df = create_df(
        spark, [make_sale(2, dealer_id=None, units_sold=0, remarks="call back")]
    )
    sales_df = create_df(spark, [make_sale(1, units_sold=-1, revenue=-100)]).union(
        invalid_df
    )
    for _ in range(2):
        add_validated_delivery(sales_df, silver, quarantine, "march")
    assert collect_sorted_rows(
        silver.read(), "sale_id", "model_category", "unit_price"
    ) == [(1, "Alfa", 100.0)]
    assert collect_sorted_rows(quarantine.read()) == [
        (*collect_sorted_rows(invalid_df)[0], "missing_id,zero_units")
    ]


def test_malformed_lines_are_quarantined_with_original_text(spark, warehouse):
    # The malformed values are synthetic test data.
    lines = [
        {"line_id": 1, "units_sold": " +2 ", "revenue": "", "date_id": "2024-02-29"},
        {"line_id": 2, "units_sold": "2.0", "revenue": " 5 ", "date_id": "2023-02-29"},
    ]
    bronze = warehouse.silver_table("typed")
    quarantine = warehouse.silver_table("unreadable")
    ingest_text_delivery(
        create_df(spark, lines, UNTYPED_SCHEMA), bronze, quarantine, "side"
    )
    assert collect_sorted_rows(bronze.read(), "line_id", "units_sold", "revenue") == [
        (1, 2, None)
    ]
    [rejected] = collect_records(quarantine.read())
    assert rejected.items() >= {**lines[1], "bad_columns": "date_id,units_sold"}.items()
