"""Forecast monthly demand per model category.

A single category is too noisy to estimate seasonality, so trend and seasonality are fitted to the
whole market, and each category is assumed to keep its recent share of that curve.

All historical months are used, downweighted by age and by how far their volume deviates from the
surrounding year's median. Months are offsets from the first forecast month, which is 0.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import number_array, coalesce_zero
from starmart.functions.dates import month_number, nullify_placeholder_date
from starmart.functions.sales import model_category
from starmart.sources.scratch import materialize

SHARE_HALF_LIFE_MONTHS = 4
CURVE_HALF_LIFE_MONTHS = 48

# A month that differs from the rolling median by this factor gets half weight. Much larger
# deviations indicate an outage or mass duplication and get near-zero weight.
OUTLIER_FACTOR = 2.5

# Ridge penalties that shrink the yearly trend and seasonal effects towards zero on short histories.
TREND_PENALTY, SEASON_PENALTY = 1.0, 0.1


def _outlier_weights(months: np.ndarray, units: np.ndarray) -> np.ndarray:
    starts = np.searchsorted(months, months - 6)
    ends = np.searchsorted(months, months + 7)
    medians = np.array(
        [np.median(units[start:end]) for start, end in zip(starts, ends)]
    )
    return 1 / (
        1 + (np.maximum(units / medians, medians / units) / OUTLIER_FACTOR) ** 4
    )


def _recency_weights(months: np.ndarray, half_life: int) -> np.ndarray:
    return 2.0 ** ((months - months[-1]) / half_life)


def _fit_market_curve(
    months: np.ndarray, units: np.ndarray, weights: np.ndarray, horizon: int
) -> list[np.ndarray]:
    """Return fitted market-wide units for the given months and the forecast for the horizon."""
    all_months = np.append(months, np.arange(horizon))
    years = (all_months - months[-1]) / 12
    x_all = np.column_stack(
        [np.ones(len(all_months)), years, np.eye(12)[all_months % 12]]
    )
    # Also weight each month by volume, so a month with very few rows cannot distort the fit.
    x_train = x_all[: len(months)]
    xtw = x_train.T * (weights * units / np.average(units, weights=weights))
    penalties = np.diag([0, TREND_PENALTY, *[SEASON_PENALTY] * 12])
    log_predictions = x_all @ np.linalg.solve(
        xtw @ x_train + penalties, xtw @ np.log(units)
    )
    return np.split(np.exp(log_predictions.clip(-50, 50)), [len(months)])


def _forecast_market(history: DataFrame, horizon: int) -> tuple[Column, np.ndarray]:
    """Return the monthly weight that converts units to market share, and the market forecast."""
    totals = sorted(history.groupBy("month").sum("dated_units").collect())
    if not totals:
        return F.lit(0.0), np.zeros(horizon)
    months, units = np.array(totals).T
    outlier_weights = _outlier_weights(months, units)
    curve_weights = outlier_weights * _recency_weights(months, CURVE_HALF_LIFE_MONTHS)
    fitted, forecast = _fit_market_curve(months, units, curve_weights, horizon)
    weights = outlier_weights * _recency_weights(months, SHARE_HALF_LIFE_MONTHS)
    weight_by_month = F.map_from_arrays(
        number_array(months, "int"),
        number_array(weights / (weights @ fitted), "double"),
    )
    return weight_by_month[F.col("month")], forecast


def _units_in_month(month: int) -> Column:
    return F.sum(F.when(F.col("month") == month, F.col("units")).otherwise(0))


def forecast_demand(sales: DataFrame, first_month: date, horizon: int = 3) -> DataFrame:
    """Forecast each category's units for ``horizon`` months from earlier sales.

    The result also includes actual units sold, and the last historical month's units as a baseline.
    Rows with placeholder dates are excluded from training.
    """
    start = F.lit(first_month.replace(day=1))
    month_offset = month_number("date_id") - month_number(start)
    dated_units = F.sum(
        F.when(nullify_placeholder_date("date_id").isNotNull(), F.col("units_sold"))
    )
    monthly_df = materialize(
        sales.filter("units_sold > 0 AND model_id IS NOT NULL AND date_id IS NOT NULL")
        .groupBy(model_category().alias("model_category"), month_offset.alias("month"))
        .agg(F.sum("units_sold").alias("units"), dated_units.alias("dated_units"))
    )
    weight, market_forecast = _forecast_market(
        monthly_df.filter("month < 0 AND dated_units > 0"), horizon
    )

    # Round to remove floating-point noise that depends on summation order.
    forecast = F.round(
        F.col("share") * F.get(number_array(market_forecast, "double"), "ahead"), 6
    )
    return (
        monthly_df.groupBy("model_category")
        .agg(
            coalesce_zero(F.sum(F.col("dated_units") * weight)).alias("share"),
            F.array(*map(_units_in_month, range(horizon))).alias("actual"),
            _units_in_month(-1).alias("baseline_units"),
            F.min("month").alias("first_sold"),
        )
        .filter("first_sold < 0")
        .select("*", F.posexplode("actual").alias("ahead", "actual_units"))
        .select(
            "model_category",
            F.add_months(start, "ahead").alias("sale_month"),
            forecast.alias("forecast_units"),
            "actual_units",
            "baseline_units",
        )
    )
