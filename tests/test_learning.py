"""Validate the ML models against exact solutions and held-out sales."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.learning import queries
from starmart.learning.churn import churn_scores
from starmart.learning.demand import forecast_demand
from starmart.learning.price_index import price_index
from starmart.learning.recommendations import recommend_models
from starmart.learning.revenue import PriceModel
from starmart.learning.segments import segment_dealers
from starmart.sources.dataset import Dataset
from tests.support import (
    get_data_dir,
    day,
    create_df,
    collect_sorted_rows,
    run_sql,
    make_sale,
    settings,
)


@pytest.fixture(params=["sf0.001", "sf0.1", "awkward"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else get_data_dir(request.param)


@pytest.mark.parametrize("folder", ["sf0.001", "awkward"], indirect=True)
def test_price_index_matches_least_squares_on_all_rows(spark, folder):
    sql = """
        SELECT model_id, date_trunc('month', date_id)::DATE AS month, ln(revenue / units_sold) AS y
        FROM bronze_sales
        WHERE model_id IS NOT NULL AND date_id IS NOT NULL AND revenue > 0 AND units_sold > 0"""
    data = run_sql(sql, folder).to_pydict()
    counts = Counter(data["month"])
    months = sorted(counts)
    base_month = min(counts, key=lambda month: (-counts[month], month))
    dummies = [
        np.equal.outer(np.array(data[column], object), sorted(set(data[column])))
        for column in ("month", "model_id")
    ]
    effects = np.linalg.lstsq(np.hstack(dummies).astype(float), data["y"], rcond=None)[
        0
    ]
    index = 100 * np.exp(effects - effects[months.index(base_month)])
    expected = [
        (month, counts[month], pytest.approx(value, rel=1e-9))
        for month, value in zip(months, index)
    ]
    assert collect_sorted_rows(queries.monthly_price_index(spark, folder)) == expected


def test_price_index_links_months_by_shared_models_and_is_null_when_disconnected(spark):
    prices = [
        ("A", 1, 10),
        ("A", 2, 20),
        ("B", 2, 900),
        ("B", 3, 450),
        ("C", 4, 5),
        ("C", 5, 6),
    ]
    sales = [
        make_sale(model_id=model, date_id=f"2024-0{month}-09", revenue=price)
        for model, month, price in prices
    ]
    actual = [
        value for *_, value in collect_sorted_rows(price_index(create_df(spark, sales)))
    ]
    assert actual == [pytest.approx(50), 100, pytest.approx(50), None, None]
    assert collect_sorted_rows(price_index(create_df(spark, [make_sale()]))) == [
        (day("2024-03-01"), 1, 100)
    ]


def test_revenue_estimates_outperform_median_price_baseline(
    spark, folder, awkward_folder
):
    sql = """
        SELECT median(revenue / units_sold) AS price,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_increment WHERE units_sold > 0))
        FROM bronze_sales WHERE revenue > 0 AND units_sold > 0"""
    median_price, expected_count = run_sql(sql, folder).to_pylist()[0].values()
    estimates_df = queries.revenue_estimate(spark, folder)
    rows = collect_sorted_rows(
        estimates_df, "units_sold", "revenue", "estimated_revenue"
    )
    assert len(rows) == expected_count and all(
        0 < estimate < math.inf for *_, estimate in rows
    )
    if folder != awkward_folder:
        labeled_rows = [
            (units, float(actual), estimate)
            for units, actual, estimate in rows
            if actual and actual > 0
        ]
        model_error = statistics.median(
            abs(estimate / actual - 1) for _, actual, estimate in labeled_rows
        )
        baseline_error = statistics.median(
            abs(units * median_price / actual - 1) for units, actual, _ in labeled_rows
        )
        assert model_error < baseline_error / 4


def test_revenue_estimates_ignore_target_column_and_decimal_point_errors(spark):
    train_rows = [make_sale(revenue=revenue) for revenue in (100, 100, 100, 10_000)]
    train_rows += [make_sale(model_id="Beta-1", revenue=40)] * 9
    test_rows = [
        make_sale(1, units_sold=2, revenue=1),
        make_sale(2, units_sold=2, revenue=None),
        make_sale(
            3,
            model_id="Alfa-999",
            dealer_id=8,
            channel="pop-up",
            ingested_at="2030-01-01",
        ),
        make_sale(4, model_id=None, dealer_id=None, channel=None),
    ]
    estimates_df = PriceModel.fit(create_df(spark, train_rows)).estimate(
        create_df(spark, test_rows)
    )
    estimates = [
        value
        for _, value in collect_sorted_rows(
            estimates_df, "sale_id", "estimated_revenue"
        )
    ]
    assert estimates == pytest.approx([200, 200, 100, 40], rel=0.002)
    assert estimates[0] == estimates[1]


def test_forecast_outperforms_last_month_baseline(spark, folder, awkward_folder):
    sql = """
        WITH sold AS (
            SELECT split_part(model_id, '-', 1) AS category, date_trunc('month', date_id) AS month,
                   units_sold, unnest([10, 11, 12]) AS ahead
            FROM bronze_sales WHERE model_id IS NOT NULL AND units_sold > 0)
        SELECT category, make_date(2024, ahead, 1),
               sum(if(month = make_date(2024, ahead, 1), units_sold, 0))::BIGINT AS actual,
               sum(if(month = DATE '2024-09-01', units_sold, 0))::BIGINT AS baseline
        FROM sold GROUP BY category, ahead HAVING min(month) < DATE '2024-10-01' ORDER BY ALL"""
    rows = collect_sorted_rows(queries.category_demand_forecast(spark, folder))
    expected = [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]
    assert [(*row[:2], *row[3:]) for row in rows] == expected
    forecast, actual, baseline = np.array([row[2:] for row in rows]).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if folder != awkward_folder and actual.sum() >= 2000:
        assert np.abs(forecast - actual).sum() < 0.5 * np.abs(baseline - actual).sum()


def collect_forecasts(sales_df, start):
    return [row[2] for row in collect_sorted_rows(forecast_demand(sales_df, start))]


def test_forecast_has_no_leakage_from_forecast_horizon(spark):
    sales_df = Dataset(spark, get_data_dir("sf0.001")).sales()
    start = date(2024, 10, 1)
    history_only_forecasts = collect_forecasts(
        sales_df.where(F.col("date_id") < start), start
    )
    assert collect_forecasts(sales_df, start) == pytest.approx(
        history_only_forecasts, rel=1e-12
    )


@pytest.mark.parametrize("flooded_day", ["2023-11-15", "2024-09-15"])
def test_forecast_is_robust_to_duplicate_spike(spark, flooded_day):
    sales_df = Dataset(spark, get_data_dir("sf0.01")).sales()
    start = date(2024, 10, 1)
    model = sales_df.agg(F.max("model_id")).first()[0]
    duplicates_df = create_df(
        spark, [make_sale(model_id=model, date_id=flooded_day)] * 12_000
    )
    forecasts_with_duplicates = collect_forecasts(sales_df.union(duplicates_df), start)
    assert sum(forecasts_with_duplicates) == pytest.approx(
        sum(collect_forecasts(sales_df, start)), rel=0.1
    )


def test_forecast_uses_full_history(spark):
    def make_monthly_sales(model, year, units):
        months = range(1, 13)
        return [
            make_sale(model_id=model, date_id=f"{year}-{m:02}-01", units_sold=units)
            for m in months
        ]

    recent_sales = make_monthly_sales("Alfa-1", 2023, 100)
    start = date(2024, 1, 1)
    forecasts = collect_forecasts(
        create_df(spark, recent_sales + make_monthly_sales("Beta-1", 2018, 50)), start
    )
    assert (
        forecasts[0] > collect_forecasts(create_df(spark, recent_sales), start)[0] + 1
        and forecasts[-1] > 0
    )


def test_churn_scores_use_full_history(spark):
    active_rows = [make_sale(ingested_at="2024-06-01")]
    cutoff = date(2024, 7, 1)
    churned_rows = [make_sale(dealer_id=2, ingested_at="2010-01-15")]
    score_dfs = (
        churn_scores(create_df(spark, rows), cutoff)
        for rows in (active_rows, active_rows + churned_rows)
    )
    assert [collect_sorted_rows(df, "churn_score") for df in score_dfs] == [
        [(0.5,)],
        [(0.75,)],
    ]


def test_churn_scores_rank_churned_dealers_higher(spark, folder):
    sql = """
        SELECT dealer_id,
               count(*) FILTER (ingested_at < '2024-07-01') AS recent_rows,
               max(ingested_at) < '2024-07-01' AS churned
        FROM bronze_sales WHERE dealer_id IS NOT NULL AND year(ingested_at) = 2024
        GROUP BY dealer_id HAVING recent_rows > 0 ORDER BY dealer_id"""
    rows = collect_sorted_rows(queries.dealer_churn_scores(spark, folder))
    expected = [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]
    assert [row[:3] for row in rows] == expected
    assert all(0 <= score <= 1 for *_, score in rows)
    churned_scores = [score for *_, churned, score in rows if churned]
    retained_scores = [score for *_, churned, score in rows if not churned]
    if min(len(churned_scores), len(retained_scores)) >= 50:
        assert np.greater.outer(churned_scores, retained_scores).mean() > 0.8


def test_churn_scores_have_no_leakage_from_rows_after_cutoff(spark):
    sales_df = Dataset(spark, get_data_dir("sf0.01")).sales()
    cutoff = date(2024, 7, 1)
    full_data_scores, history_only_scores = (
        [score for *_, score in collect_sorted_rows(churn_scores(df, cutoff))]
        for df in (sales_df, sales_df.where("ingested_at < '2024-07-01'"))
    )
    assert full_data_scores == pytest.approx(history_only_scores, rel=1e-9)


def test_dealers_are_assigned_to_nearest_centroid(spark, folder):
    sql = """
        SELECT dealer_id, split_part(model_id, '-', 1) AS category, sum(units_sold)::BIGINT AS units
        FROM bronze_sales WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL AND units_sold > 0
        GROUP BY ALL"""
    units = (
        run_sql(sql, folder)
        .to_pandas()
        .pivot(index="dealer_id", columns="category")
        .fillna(0)
    )
    rows = collect_sorted_rows(queries.dealer_segments(spark, folder))
    dealers, totals, segments, distances = map(np.array, zip(*rows))
    assert list(dealers) == list(units.index) and list(totals) == list(
        units.sum(axis=1)
    )
    assert set(segments) == set(range(5))
    profiles = units.to_numpy() / totals[:, None]
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(dealers)), segments], abs=1e-12
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-12).mean() >= 0.98


@pytest.mark.parametrize("mixes", [1, 3, 5])
def test_up_to_five_distinct_profiles_get_separate_segments(spark, mixes):
    ratios = [1, 2, 1000, 1100, 20][:mixes] + [1] * 200
    sales = [
        make_sale(dealer_id=n, units_sold=ratio * (n + 1))
        for n, ratio in enumerate(ratios)
    ]
    sales += [
        make_sale(dealer_id=n, model_id="Beta-1", units_sold=n + 1)
        for n in range(len(ratios))
    ]
    segments_df = segment_dealers(create_df(spark, sales))
    segments = [
        segment
        for _, segment in collect_sorted_rows(segments_df, "dealer_id", "segment")
    ]
    assert len(set(segments[:mixes])) == mixes and set(segments[mixes:]) == {
        segments[0]
    }


def test_recommendations_exclude_sold_models_and_outperform_popularity_baseline(
    spark, folder
):
    def get_models_by_dealer(table):
        sql = f"SELECT dealer_id, model_id FROM {table} WHERE dealer_id || model_id IS NOT NULL"
        models_by_dealer = defaultdict(set)
        for row in run_sql(sql, folder).to_pylist():
            models_by_dealer[row["dealer_id"]].add(row["model_id"])
        return models_by_dealer

    train = get_models_by_dealer("bronze_sales")
    holdout = get_models_by_dealer("bronze_increment")
    dealer_counts = Counter(model for models in train.values() for model in models)
    models_by_popularity = sorted(
        dealer_counts, key=lambda model: (-dealer_counts[model], model)
    )
    recommendations = defaultdict(list)
    for dealer, rank, model, is_hit in collect_sorted_rows(
        queries.model_recommendations(spark, folder)
    ):
        recommendations[dealer].append(model)
        assert rank == len(recommendations[dealer]) and is_hit == (
            model in holdout[dealer]
        )

    hits = baseline_hits = 0
    for dealer, sold_models in train.items():
        unsold_models = [
            model for model in models_by_popularity if model not in sold_models
        ]
        assert len(recommendations[dealer]) == min(10, len(unsold_models))
        assert len(recommendations[dealer]) == len(
            set(recommendations[dealer]) & set(unsold_models)
        )
        hits += len(holdout[dealer].intersection(recommendations[dealer]))
        baseline_hits += len(holdout[dealer].intersection(unsold_models[:10]))
    assert recommendations.keys() == train.keys()
    if len(models_by_popularity) > 100:
        assert hits > 3 * baseline_hits


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_recommendations_exclude_sold_models_and_fall_back_to_total_votes(
    spark, broadcast_limit
):
    # Weighted vote totals: Alfa-1 2.8, Beta-1 2.2, Alfa-2 1.8, Alfa-3 and Alfa-4 0.8 each.
    sold_models = {
        1: ["Alfa-1", "Alfa-2", "Alfa-3", "Alfa-4", "Beta-1"],
        2: ["Alfa-1", "Alfa-2"],
        3: ["Alfa-1", "Alfa-1", None],
        4: ["Beta-1"],
        5: ["Beta-1"],
        None: ["Gamma-1"],
    }
    sales_df = create_df(
        spark,
        [
            make_sale(dealer_id=n, model_id=model)
            for n in sold_models
            for model in sold_models[n]
        ],
    )
    expected_rankings = {
        2: ["Alfa-3", "Alfa-4", "Beta-1"],
        3: ["Alfa-2", "Alfa-3", "Alfa-4", "Beta-1"],
        4: ["Alfa-1", "Alfa-2", "Alfa-3", "Alfa-4"],
        5: ["Alfa-1", "Alfa-2", "Alfa-3", "Alfa-4"],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for top_k in (2, 10):
            assert collect_sorted_rows(recommend_models(sales_df, top_k)) == [
                (dealer, rank, model)
                for dealer, models in expected_rankings.items()
                for rank, model in enumerate(models[:top_k], 1)
            ]
