"""Boundary-case tests for reports and quality checks, with hand-calculated expected results."""

from starmart.quality.gate import check_thresholds
from starmart.quality.monitor import delivery_gaps, landing_delays
from starmart.reports.restatements import restatements
from starmart.reports.sales import running_revenue
from starmart.reports.star import abc_classes, quarter_pivot
from starmart.schema import BRANCH
from starmart.sources.dataset import STORED_SCHEMAS
from tests.small_star import create_small_dimensions
from tests.support import day, create_df, collect_sorted_rows, make_sale


def fact(spark, *rows):
    return create_df(spark, rows, STORED_SCHEMAS["stored_fact"])


def test_abc_class_changes_when_preceding_share_equals_threshold(spark):
    revenues = {1: 50, 2: 30, 3: 15, 4: 2.5, 5: 2.5, 6: 0, 7: -9}
    branches_df = create_df(
        spark, [(n, "x", n) for n in revenues], STORED_SCHEMAS["stored_dim_branch"]
    )
    sales_df = fact(
        spark, *({BRANCH.key: n, "revenue": amount} for n, amount in revenues.items())
    )
    classified_df = abc_classes(sales_df, {BRANCH: branches_df})
    assert collect_sorted_rows(
        classified_df, "branch_id", "place", "cumulative_share", "abc_class"
    ) == [
        (1, 1, 0.5, "A"),
        (2, 2, 0.8, "A"),
        (3, 3, 0.95, "B"),
        (4, 4, 0.975, "C"),
        (5, 5, 1.0, "C"),
    ]


def test_delivery_gap_requires_at_least_thirty_inactive_days(spark):
    ingestions = [
        (1, "2023-01-01 23:59"),
        (1, "2023-02-01"),
        (1, "2023-03-03"),
        (None, "2023-04-02"),
    ]
    sales_df = create_df(
        spark,
        [make_sale(dealer_id=dealer, ingested_at=ts) for dealer, ts in ingestions],
    )
    assert collect_sorted_rows(delivery_gaps(sales_df)) == [
        (1, day("2023-01-02"), day("2023-01-31"), 30, False),
        (1, day("2023-03-04"), day("2023-04-02"), 30, True),
    ]


def test_rolling_four_week_revenue_spans_year_boundary_and_ytd_resets(spark):
    daily_revenue = {
        "2023-12-09": 1,
        "2023-12-10": 10,
        "2024-01-05": None,
        "2024-01-06": -100,
    }
    sales_df = create_df(
        spark,
        [
            make_sale(date_id=date, revenue=amount)
            for date, amount in daily_revenue.items()
        ],
    )
    totals = [row[2:] for row in collect_sorted_rows(running_revenue(sales_df))]
    assert totals == [(1, 1, 1), (10, 11, 11), (0, 11, 0), (-100, -90, -100)]


def test_quarter_pivot_distinguishes_null_revenue_from_net_zero(spark):
    sales_df = fact(
        spark,
        (11, 21, 31, 43, None, 1, None),
        (11, 21, 31, 41, 5, 1, 5.0),
        (12, 21, 31, 42, -5, -1, 5.0),
        (11, 21, 31, None, 9, 1, 9.0),
    )
    assert collect_sorted_rows(
        quarter_pivot(sales_df, create_small_dimensions(spark))
    ) == [
        (1, 2020, None, None, None, None, None),
        (1, 2024, 0, None, None, None, 0),
    ]


def test_landing_delay_uses_latest_sale_date_and_first_ingestion_time(spark):
    rows = [
        make_sale(1, date_id="2024-03-01", ingested_at="2024-03-02 23:59"),
        make_sale(1, date_id="2024-03-01", ingested_at="2024-09-01"),
        make_sale(2, date_id="2024-02-01", ingested_at="2024-03-08"),
        make_sale(2, date_id="2024-03-01", ingested_at="2024-03-20"),
        make_sale(3, date_id="2024-03-01", ingested_at="2024-04-01"),
        make_sale(4, date_id="2024-03-01", ingested_at="2024-05-31"),
        make_sale(5, date_id="1970-01-01"),
    ]
    expected = [(day("2024-03-01"), 4, 0.25, 0.5, 0.5, 0.75, 91)]
    assert collect_sorted_rows(landing_delays(create_df(spark, rows))) == expected


def test_restatements_include_corrections_and_ignore_duplicates(spark):
    rows = [
        make_sale(1),
        make_sale(1, ingested_at="2024-04-01"),
        make_sale(2, revenue=10),
        make_sale(2, revenue=20, ingested_at="2024-04-01"),
        make_sale(3, revenue=1, date_id="2024-02-29"),
        make_sale(3, revenue=1, ingested_at="2024-04-01"),
    ]
    assert collect_sorted_rows(restatements(create_df(spark, rows))) == [
        (day("2024-02-01"), 0, 0, 1, 0, 1),
        (day("2024-03-01"), 3, 2, 110, 121, 231),
    ]


def test_quality_check_passes_when_violation_rate_equals_threshold(spark):
    rows = (
        [make_sale(units_sold=0)] * 2 + [make_sale(revenue=-1)] * 2 + [make_sale()] * 96
    )
    violations_df = check_thresholds(create_df(spark, rows)).filter("broken_rows > 0")
    assert collect_sorted_rows(violations_df, "rule", "passed") == [
        ("sign_mismatch", False),
        ("zero_units", True),
    ]
