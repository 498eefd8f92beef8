"""Queries that fit the models on a data folder and compare predictions with actual outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.learning.churn import churn_scores
from starmart.learning.demand import forecast_demand
from starmart.learning.price_index import price_index
from starmart.learning.recommendations import recommend_models, with_hits
from starmart.learning.revenue import PriceModel
from starmart.learning.segments import segment_dealers
from starmart.sources.dataset import Dataset

FIRST_FORECAST_MONTH = date(2024, 10, 1)
CHURN_CUTOFF = date(2024, 7, 1)


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly price index, adjusted for changes in model mix."""
    return price_index(Dataset(spark, data_dir).sales())


def revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue from sales history for each distinct incremental row with positive units."""
    dataset = Dataset(spark, data_dir)
    output_cols = ("sale_id", "ingested_at", "units_sold", "revenue")
    new_sales = dataset.increment().filter("units_sold > 0")
    df = new_sales.select(*output_cols, "model_id", "dealer_id", "channel").distinct()
    return (
        PriceModel.fit(dataset.sales())
        .estimate(df)
        .select(*output_cols, "estimated_revenue")
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast and actual units for October to December 2024."""
    return forecast_demand(Dataset(spark, data_dir).sales(), FIRST_FORECAST_MONTH)


def dealer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active dealer's six-month churn risk as of mid-2024 and the actual outcome."""
    return churn_scores(Dataset(spark, data_dir).sales(), CHURN_CUTOFF)


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into five segments by the mix of categories they sell."""
    return segment_dealers(Dataset(spark, data_dir).sales())


def model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten models per dealer and flag those it sold in the incremental batch."""
    dataset = Dataset(spark, data_dir)
    return with_hits(recommend_models(dataset.sales()), dataset.increment())
