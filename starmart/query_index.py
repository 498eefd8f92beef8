"""Registries of data directory queries and warehouse reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.learning import queries as learning
from starmart.matching import queries as matching
from starmart.operators.star import Dimensions
from starmart.plans.queries import dimensions, facts, runs, silver
from starmart.quality import monitor, profile, sales_checks, star_audit
from starmart.quality import queries as quality
from starmart.reports import estimates, restatements, sales, star
from starmart.reports import queries as reports

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        runs,
        silver,
        dimensions,
        facts,
        reports,
        quality,
        matching,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SILVER_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "branch_ranking": sales.branch_ranking,
    "year_over_year": sales.year_over_year,
    "running_revenue": sales.running_revenue,
    "cohort_retention": sales.cohort_retention,
    "sold_together": sales.sold_together,
    "restatements": restatements.restatements,
    "price_quantiles": estimates.price_quantiles,
    "price_outliers": sales_checks.price_outliers,
    "column_profile": profile.profile_columns,
    "daily_volume": monitor.daily_volume,
    "delivery_gaps": monitor.delivery_gaps,
    "landing_delays": monitor.landing_delays,
}

STAR_REPORTS: dict[str, Callable[[DataFrame, Dimensions], DataFrame]] = {
    "sales_cube": star.sales_cube,
    "top_models": star.top_models,
    "market_share": star.market_share,
    "quarter_pivot": star.quarter_pivot,
    "abc_classes": star.abc_classes,
    "integrity": star_audit.integrity,
}
