"""Report queries over a data directory. Equivalent SQL is in the ``sql`` directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import estimates, sales, star
from starmart.reports.restatements import restatements
from starmart.schema import BRANCH, DATE, DEALER, MODEL
from starmart.sources.dataset import Dataset
from starmart.sources.scratch import scratch_path
from starmart.sources.tables import VersionedTable

CALENDAR_DAYS = (date(2018, 1, 1), date(2025, 12, 31))
COMPARED_YEARS = (2023, 2024)


def units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per year and branch name, ordered by year and then by units descending."""
    return sales.branch_ranking(Dataset(spark, data_dir).sales())


def branch_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's annual units and revenue with the prior year."""
    return sales.year_over_year(Dataset(spark, data_dir).sales())


def dealer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing four-week and year-to-date revenue per dealer."""
    return sales.running_revenue(Dataset(spark, data_dir).sales())


def dealer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for quarterly cohorts of new dealers."""
    return sales.cohort_retention(Dataset(spark, data_dir).all_sales())


def revenue_price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's 2023-2024 revenue change to volume, price and model range."""
    return sales.price_volume_split(Dataset(spark, data_dir).sales(), *COMPARED_YEARS)


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue as first reported, as restated and without deduplication."""
    return restatements(Dataset(spark, data_dir).all_sales())


def models_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of models sold by the same branch in the same month."""
    return sales.sold_together(Dataset(spark, data_dir).sales())


def sales_name_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row with the dealer's name as of the sale date and its current name."""
    return sales.with_dealer_names(Dataset(spark, data_dir).sales())


def star_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by year, category and dealer, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return star.sales_cube(dataset.fact(), dataset.dimensions(DEALER, MODEL, DATE))


def top_models_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling models per branch and year."""
    dataset = Dataset(spark, data_dir)
    return star.top_models(dataset.fact(), dataset.dimensions(BRANCH, MODEL, DATE))


def category_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly rank and share of units sold."""
    dataset = Dataset(spark, data_dir)
    return star.market_share(dataset.fact(), dataset.dimensions(MODEL, DATE))


def dealer_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each dealer's annual revenue into one column per quarter."""
    dataset = Dataset(spark, data_dir)
    return star.quarter_pivot(dataset.fact(), dataset.dimensions(DEALER, DATE))


def branch_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by revenue and assign ABC classes to identify the top contributors."""
    dataset = Dataset(spark, data_dir)
    return star.abc_classes(dataset.fact(), dataset.dimensions(BRANCH))


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine for 2018 to 2025 with daily sales from the fact table."""
    dataset = Dataset(spark, data_dir)
    return star.sales_calendar(dataset.fact(), dataset.dimensions(DATE), *CALENDAR_DAYS)


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sales, dealers and branches per category from stored monthly sketches."""
    sketch_table = VersionedTable(spark, scratch_path(spark, "sketches"))
    sketch_table.replace(estimates.monthly_sketches(Dataset(spark, data_dir).sales()))
    return estimates.estimate_active_members(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit price quantiles per category and year."""
    return estimates.price_quantiles(Dataset(spark, data_dir).sales())
