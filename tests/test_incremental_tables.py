"""Test incremental loads of the current sales, summary and name history tables."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import summary as summary_module
from starmart.plans.current_sales import merge_sales
from starmart.plans.history import load_history
from starmart.plans.summary import read_summary, refresh_summary
from starmart.schema import DEALER, PERIOD
from tests.support import (
    day,
    create_df,
    parse_utc_timestamp,
    collect_sorted_rows,
    make_sale,
)

FIRST_BATCH = [
    make_sale(1, ingested_at="2022-01-01", date_id="2022-01-01"),
    make_sale(2, dealer_id=2),
    make_sale(3, dealer_id=3),
    make_sale(4, dealer_id=3, revenue=None),
]
SECOND_BATCH = [
    make_sale(1, ingested_at="2021-01-01", revenue=1),
    make_sale(2, dealer_id=None, ingested_at="2024-05-01", revenue=7),
    make_sale(3, dealer_id=3, revenue=None),
    make_sale(5, dealer_id=None, ingested_at="2024-05-01"),
]
EXPECTED_SUMMARY = [
    (None, day("2024-03-01"), 2, 2, 107),
    (1, day("2022-01-01"), 1, 1, 100),
    (3, day("2024-03-01"), 2, 2, None),
]


def test_merge_sales_is_idempotent_and_skips_unaffected_partitions(spark, warehouse):
    sales_table = warehouse.silver_table("current", PERIOD)
    merge_sales(create_df(spark, FIRST_BATCH), sales_table)
    old_files = sales_table.read(partitions=[20221]).inputFiles()
    for _ in range(2):
        merge_sales(create_df(spark, SECOND_BATCH), sales_table)
        revenues = dict(collect_sorted_rows(sales_table.read(), "sale_id", "revenue"))
        assert (
            revenues == {1: 100, 2: 7, 3: None, 4: None, 5: 100}
            and sales_table.read().count() == 5
        )
    assert sales_table.read(partitions=[20221]).inputFiles() == old_files


def test_named_batch_is_merged_once_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    sales_table = warehouse.silver_table("current", PERIOD)
    initial_rows = [
        make_sale(1, ingested_at="1970-01-02"),
        make_sale(2, ingested_at="1970-01-03"),
    ]
    for batch_name, rows in (
        ("first", initial_rows),
        ("fix", [make_sale(2, revenue=7)]),
        ("fix", [make_sale(2)]),
    ):
        merge_sales(create_df(spark, rows), sales_table, batch_name, grain=F.unix_date)
    assert collect_sorted_rows(sales_table.read(), "sale_id", "revenue") == [
        (1, 100),
        (2, 7),
    ]
    assert sales_table.current.number == 1 and sales_table.unchanged_partitions(
        since=0
    ) == {1}


@pytest.fixture
def summary_tables(spark, warehouse):
    tables = warehouse.silver_table("summary", PERIOD), warehouse.silver_table(
        "ledger", PERIOD
    )
    refresh_summary(create_df(spark, FIRST_BATCH), *tables)
    return tables


def test_corrections_move_sales_between_groups_once(spark, summary_tables):
    summary_table, _ = summary_tables
    old_files = summary_table.read(partitions=[20221]).inputFiles()
    for _ in range(2):
        refresh_summary(create_df(spark, SECOND_BATCH), *summary_tables)
        assert collect_sorted_rows(read_summary(summary_table)) == EXPECTED_SUMMARY
    assert summary_table.read(partitions=[20221]).inputFiles() == old_files


def test_refresh_can_be_retried_after_failure_between_ledger_and_summary_writes(
    spark, summary_tables, monkeypatch
):
    def raise_connection_error(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(summary_module, "add_to_totals", raise_connection_error)
        refresh_summary(create_df(spark, SECOND_BATCH), *summary_tables)
    refresh_summary(create_df(spark, SECOND_BATCH), *summary_tables)
    assert collect_sorted_rows(read_summary(summary_tables[0])) == EXPECTED_SUMMARY


def test_late_arriving_row_splits_existing_scd2_version(spark, warehouse):
    def create_batch(*observations):
        rows = [
            make_sale(dealer_name=name, ingested_at=f"{year}-01-01")
            for year, name in observations
        ]
        return create_df(spark, rows)

    tables = warehouse.gold_table("history", PERIOD), warehouse.silver_table(
        "sightings", PERIOD
    )
    load_history(
        create_batch((2018, "Z"), (2019, "A"), (2022, "A"), (2023, "B")),
        *tables,
        DEALER,
    )
    closed_version_files = tables[0].read(partitions=[20191]).inputFiles()
    for _ in range(2):
        load_history(
            create_batch((2021, "X"), (2024, "B"), (2025, None)), *tables, DEALER
        )
    start_times = [
        parse_utc_timestamp(f"{year}-01-01") for year in (2018, 2019, 2021, 2022, 2023)
    ]
    history_df = tables[0].read_by_name()
    actual = collect_sorted_rows(
        history_df, "version_number", "dealer_name", "valid_from", "valid_to"
    )
    assert actual == list(
        zip(range(1, 6), "ZAXAB", start_times, [*start_times[1:], None])
    )
    assert tables[0].read(partitions=[20191]).inputFiles() == closed_version_files
    assert tables[1].read().count() == 6 and tables[0].current.number == 1


def test_late_arriving_row_does_not_rewrite_partitions_of_other_dealers(
    spark, warehouse
):
    def create_batch(*observations):
        rows = [
            make_sale(dealer_id=id_, dealer_name=name, ingested_at=ts)
            for id_, name, ts in observations
        ]
        return create_df(spark, rows)

    history_table, observations_table = (
        warehouse.silver_table(name, PERIOD) for name in ("history", "seen")
    )
    name_changes = [(2, str(year), f"{year}-01-01") for year in (2020, 2021, 2022)]
    load_history(
        create_batch((1, "New", "2019-01-01"), *name_changes),
        history_table,
        observations_table,
        DEALER,
    )
    late_df = create_batch((1, "Old", "2018-01-01"), (2, "2020", "2020-06-01"))
    load_history(late_df, history_table, observations_table, DEALER)
    assert history_table.unchanged_partitions(since=0) == {20211, 20221}
    first_dealer_df = history_table.read().filter("dealer_id = 1")
    assert collect_sorted_rows(first_dealer_df, "version_number", "dealer_name") == [
        (1, "Old"),
        (2, "New"),
    ]
