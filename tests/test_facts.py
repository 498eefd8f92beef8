import pytest

from starmart.functions.dates import periods_between
from starmart.plans.export import export_wide
from starmart.plans.facts import backfill_fact, merge_fact, refresh_fact
from starmart.plans.repair import add_inferred_members, repair_duplicates
from starmart.plans.silver import to_silver
from starmart.quality.star_audit import integrity
from starmart.schema import BRANCH, DEALER, FACT_COLUMNS
from starmart.sources.dataset import STORED_SCHEMAS
from tests.small_star import create_small_dimensions
from tests.support import day, failing_write, create_df, collect_sorted_rows, make_sale

MARCH_FACT = (11, 21, 31, 41, 1, 1, 1.0)
MARCH_FACT_NO_DEALER = (None, 21, 31, 41, 2, 1, 2.0)
JANUARY_FACT = (12, 22, 31, 42, 3, 1, 3.0)
OLD_FACT = (14, 21, 31, 43, 4, 1, 4.0)


@pytest.fixture
def star(spark, warehouse):
    rows = [
        MARCH_FACT,
        MARCH_FACT,
        MARCH_FACT_NO_DEALER,
        JANUARY_FACT,
        OLD_FACT,
        OLD_FACT,
    ]
    warehouse.copy_in(
        create_small_dimensions(spark),
        create_df(spark, rows, STORED_SCHEMAS["stored_fact"]),
    )
    warehouse.set_up()
    return warehouse


def collect_fact_rows(warehouse):
    return collect_sorted_rows(warehouse.fact.read_by_name(), *FACT_COLUMNS)


def test_full_refresh_overwrites_fact_with_one_row_per_input_row(spark, star):
    sales = [make_sale(), make_sale(), make_sale(dealer_id=None, model_id="alfa-100")]
    refresh_fact(to_silver(create_df(spark, sales)), star.fact, star.read_dimensions())
    duplicate_row = (11, 21, 31, 41, 100, 1, 100.0)
    assert collect_fact_rows(star) == [
        (None, 21, None, 41, 100, 1, 100.0),
        duplicate_row,
        duplicate_row,
    ]


def test_merge_is_idempotent_including_null_keys(spark, star):
    old_files = star.fact.read(partitions=[20202]).inputFiles()
    silver_df = to_silver(
        create_df(
            spark, [make_sale(), make_sale(units_sold=3), make_sale(dealer_id=None)]
        )
    )
    for _ in range(2):
        merge_fact(silver_df, star.fact, star.read_dimensions())
        merged_rows = [
            (None, 21, 31, 41, 100, 1, 100.0),
            (11, 21, 31, 41, 200, 4, 50.0),
        ]
        assert collect_fact_rows(star) == [
            *merged_rows,
            JANUARY_FACT,
            OLD_FACT,
            OLD_FACT,
        ]
    assert star.fact.read(partitions=[20202]).inputFiles() == old_files


def test_merge_failure_between_writes_leaves_fact_unchanged(spark, star):
    original_rows = collect_fact_rows(star)
    with failing_write("fact_sales", write=2):
        merge_fact(
            to_silver(create_df(spark, [make_sale()])),
            star.fact,
            star.read_dimensions(),
        )
    assert (
        collect_fact_rows(star)
        == collect_sorted_rows(star.fact.read(), *FACT_COLUMNS)
        == original_rows
    )


def test_backfill_leaves_fact_unchanged_when_quarantine_write_fails(spark, star):
    original_rows = collect_fact_rows(star)
    silver_df = to_silver(create_df(spark, [make_sale()]))
    date_range = (day("2024-03-01"), day("2024-03-31"))
    quarantine_table = star.silver_table("undated")
    with failing_write("undated"):
        backfill_fact(
            silver_df, star.fact, star.read_dimensions(), *date_range, quarantine_table
        )
    assert collect_fact_rows(star) == original_rows


def test_backfill_overwrites_only_date_range_and_quarantines_unknown_dates(spark, star):
    sales = [
        make_sale(1),
        make_sale(2, date_id="2024-03-05"),
        make_sale(3, date_id="2024-01-15"),
    ]
    silver_df = to_silver(create_df(spark, sales))
    quarantine_table = star.silver_table("undated")
    for _ in range(2):
        date_range = day("2024-02-01"), day("2024-03-31")
        backfill_fact(
            silver_df, star.fact, star.read_dimensions(), *date_range, quarantine_table
        )
        assert collect_fact_rows(star) == [
            (11, 21, 31, 41, 100, 1, 100.0),
            JANUARY_FACT,
            OLD_FACT,
            OLD_FACT,
        ]
        assert collect_sorted_rows(quarantine_table.read()) == collect_sorted_rows(
            silver_df.filter("sale_id = 2")
        )


def test_periods_between_spans_year_boundary():
    assert periods_between(day("2023-09-30"), day("2024-04-01")) == [
        20233,
        20234,
        20241,
        20242,
    ]


@pytest.mark.parametrize("stops_at", ["fact_sales", "dim_branch"])
def test_interrupted_repair_leaves_no_orphans_and_can_be_retried(star, stops_at):
    with failing_write(stops_at):
        repair_duplicates(star, [DEALER, BRANCH])
    audit_df = integrity(star.fact.read(), star.read_dimensions())
    assert collect_sorted_rows(audit_df, "orphan_facts") == [(0,)] * 4

    key_map = repair_duplicates(star, [DEALER, BRANCH]).key_map
    assert "rekeyed" not in star.fact.read_by_name().columns
    assert collect_sorted_rows(key_map) == [("branch", 22, 21), ("dealer", 12, 11)]
    assert collect_fact_rows(star) == [
        MARCH_FACT_NO_DEALER,
        MARCH_FACT,
        MARCH_FACT,
        (11, 21, *JANUARY_FACT[2:]),
        OLD_FACT,
        OLD_FACT,
    ]
    assert collect_sorted_rows(star.dimension(DEALER).read_by_name(), DEALER.key) == [
        (11,),
        (13,),
        (14,),
    ]
    assert collect_sorted_rows(star.dimension(BRANCH).read_by_name()) == [
        (10, "North", 21)
    ]


def test_export_is_partitioned_by_year(spark, star, tmp_path):
    export_path = str(tmp_path / "wide")
    for _ in range(2):
        export_wide(star.fact.read(), star.read_dimensions(), export_path)
    assert spark.read.parquet(export_path).count() == 6
    partition_df = spark.read.parquet(f"{export_path}/calendar_year=2020")
    assert collect_sorted_rows(partition_df, "date_id") == [(day("2020-05-05"),)] * 2


def test_adds_one_inferred_member_per_orphan_key(spark, star):
    orphan = (77, 21, 31, 41, 1, 1, 1.0)
    star.copy_in(
        {},
        create_df(
            spark, [orphan, orphan, MARCH_FACT_NO_DEALER], STORED_SCHEMAS["stored_fact"]
        ),
    )
    for _ in range(2):
        add_inferred_members(star, [DEALER])
    dealers_df = star.dimension(DEALER).read_by_name()
    assert dealers_df.count() == 5
    assert collect_sorted_rows(dealers_df.filter("dealer_name IS NULL")) == [
        (None, None, 77)
    ]
