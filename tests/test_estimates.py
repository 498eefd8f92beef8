"""Validate approximate aggregations and stratified samples against exact results."""

import math
import statistics
from collections import defaultdict

import pytest

from starmart.quality.queries import audit_sample
from starmart.quality.sales_checks import sample_per_dealer
from starmart.reports.estimates import QUANTILES
from starmart.reports.queries import approx_active_members, approx_price_quantiles
from tests.support import get_data_dir, collect_records, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return get_data_dir("sf0.1") if request.param == "sample" else awkward_folder


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT period, date_trunc(period, date_id)::DATE, split_part(model_id, '-', 1), count(*),
               count(DISTINCT sale_id), count(DISTINCT dealer_id), count(DISTINCT branch_id)
        FROM (SELECT *, unnest(['month', 'year']) AS period FROM bronze_sales)
        WHERE date_id IS NOT NULL GROUP BY ALL ORDER BY ALL NULLS FIRST"""
    expected = [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]
    actual = collect_sorted_rows(approx_active_members(spark, folder))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        for approx_count, exact_count in zip(actual_row[4:], expected_row[4:]):
            assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = """
        SELECT split_part(model_id, '-', 1) AS category, sale_year,
               list_sort(list(revenue::DOUBLE / units_sold)) AS prices
        FROM bronze_sales WHERE revenue > 0 AND units_sold > 0 GROUP BY ALL"""
    prices_by_group = {
        (r["category"], r["sale_year"]): r["prices"]
        for r in run_sql(sql, folder).to_pylist()
    }
    actual = collect_records(approx_price_quantiles(spark, folder))
    assert len(actual) == len(prices_by_group)
    for row in actual:
        prices = prices_by_group[row["model_category"], row["sale_year"]]
        assert row["row_count"] == (size := len(prices))
        for name, probability in QUANTILES.items():
            min_rank = max(math.floor((probability - 0.005) * size), 1)
            max_rank = min(math.ceil((probability + 0.005) * size) + 1, size)
            assert prices[min_rank - 1] <= row[name] <= prices[max_rank - 1]


def test_audit_sample_selects_two_percent_of_current_sales_per_dealer(spark, folder):
    sql = """
        SELECT sale_id, dealer_id, revenue FROM bronze_sales
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1"""
    strata = defaultdict(dict)
    samples_by_dealer = defaultdict(list)
    for row in run_sql(sql, folder).to_pylist():
        strata[row["dealer_id"]][row["sale_id"]] = row["revenue"]
    for row in collect_records(audit_sample(spark, folder)):
        samples_by_dealer[row["dealer_id"]].append(row)

    assert samples_by_dealer.keys() == strata.keys()
    for dealer, rows in samples_by_dealer.items():
        stratum = strata[dealer]
        assert (
            len({row["sale_id"] for row in rows})
            == len(rows)
            == math.ceil(len(stratum) / 50)
        )
        for row in rows:
            assert row["revenue"] == stratum[row["sale_id"]]
            assert (row["stratum_size"], row["weight"]) == (
                len(stratum),
                len(stratum) / len(rows),
            )
        if len(rows) >= 200:
            median_sale_id = statistics.median(stratum)
            assert (
                0.4
                < statistics.mean(row["sale_id"] < median_sale_id for row in rows)
                < 0.6
            )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, like_a_cluster):
    sales_df = spark.range(3000).selectExpr(
        "id AS sale_id",
        "timestamp'2024-01-01' AS ingested_at",
        "id % 2 AS dealer_id",
        "1 AS revenue",
    )
    sampled_rows = collect_sorted_rows(sample_per_dealer(sales_df))
    assert (
        collect_sorted_rows(sample_per_dealer(sales_df.union(sales_df).repartition(5)))
        == sampled_rows
    )
    assert collect_sorted_rows(sample_per_dealer(sales_df, seed=1)) != sampled_rows
