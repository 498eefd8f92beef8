"""Estimate expected sale revenue, for imputing missing amounts and validating suspect ones.

The estimate is the model's median price, adjusted by the average markup of the channel, the dealer
and the quarter. Prices are bucketed into integer bands on a log scale, which makes the fit robust
to misplaced decimal points and independent of the order in which rows are aggregated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import coalesce_zero
from starmart.functions.dates import period_of, utc_day
from starmart.functions.sales import has_valid_price, model_category, unit_price
from starmart.operators.lookup import lookup, lookup_each
from starmart.operators.median import BANDS_PER_LOG_UNIT, log_band, find_median_bands
from starmart.sources.scratch import materialize

# A row uses the median of the first matching level, falling back to the overall median.
PRICE_LEVELS = ("model_id", "model_category")
MARKUP_FACTORS = ("channel", "dealer_id", "quarter")

# A price further than this from its model's median is treated as a data error, not a markup.
MAX_MARKUP_BANDS = int(math.log(2) * BANDS_PER_LOG_UNIT)

# Each markup is smoothed with this many zero-markup sales, so small samples shrink towards zero.
PRIOR_SALES = 3


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "model_category": model_category(),
            "quarter": period_of(utc_day("ingested_at")),
        }
    )


def _grouping_level(columns: tuple[str, ...]) -> Column:
    """Return the name of the column in a row's grouping set, or "all" if there is none."""
    names = (F.when(F.grouping(column) == 0, column) for column in columns)
    return F.coalesce(*names, F.lit("all")).alias("about")


def _select_level(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col("about") == column).selectExpr(
        column, f"bands AS bands_of_{column}"
    )


def _compute_median_prices(priced_sales: DataFrame) -> DataFrame:
    grouping_sets = [["band"], *([level, "band"] for level in PRICE_LEVELS)]
    histograms = (
        priced_sales.groupBy(*PRICE_LEVELS, "band")
        .count()
        .groupingSets(grouping_sets, *PRICE_LEVELS, "band")
        .agg(F.sum("count").alias("count"), _grouping_level(PRICE_LEVELS))
    )
    lower_medians = find_median_bands(histograms, ["about", *PRICE_LEVELS]).filter(
        "below < low"
    )
    return lower_medians.selectExpr("about", *PRICE_LEVELS, "band AS bands")


def _compute_markups(priced_sales: DataFrame, medians: DataFrame) -> DataFrame:
    smoothed_mean = F.sum("markup") / (F.count("*") + PRIOR_SALES)
    return (
        lookup(priced_sales, _select_level(medians, "model_id"), "model_id", "inner")
        .selectExpr(*MARKUP_FACTORS, "band - bands_of_model_id AS markup")
        .filter(F.abs("markup") <= MAX_MARKUP_BANDS)
        .groupingSets([[factor] for factor in MARKUP_FACTORS], *MARKUP_FACTORS)
        .agg(smoothed_mean.alias("bands"), _grouping_level(MARKUP_FACTORS))
    )


@dataclass(frozen=True)
class PriceModel:
    """Median prices per model, per category and overall, and markups per factor, all in bands.

    In both tables ``about`` names the grouping column that is populated for the row.
    """

    medians: DataFrame
    markups: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame) -> PriceModel:
        """Fit on sales with a valid price, in two passes that shuffle only aggregates."""
        priced_sales = _with_features(sales.filter(has_valid_price())).withColumn(
            "band", log_band(unit_price())
        )
        medians = materialize(_compute_median_prices(priced_sales))
        return cls(medians, materialize(_compute_markups(priced_sales, medians)))

    def estimate(self, sales: DataFrame) -> DataFrame:
        """Add ``estimated_revenue``, without using the rows' actual revenue.

        An unseen model falls back to its category's price, then to the overall price. An unseen
        channel or dealer has no markup, and later quarters use the last fitted quarter's markup.
        """
        # Only dealer markups grow with the data. Separate the rest so they can be broadcast.
        non_dealer_markups = materialize(self.markups.filter("about <> 'dealer_id'"))
        lookup_tables = {
            **{level: _select_level(self.medians, level) for level in PRICE_LEVELS},
            **{
                factor: _select_level(non_dealer_markups, factor)
                for factor in ("channel", "quarter")
            },
            "dealer_id": _select_level(self.markups, "dealer_id"),
        }
        last_quarter = non_dealer_markups.agg(F.max("quarter")).scalar()
        features_df = _with_features(sales).withColumn(
            "quarter", F.least("quarter", last_quarter)
        )

        overall_median = self.medians.filter("about = 'all'").select("bands").scalar()
        median = coalesce_zero(
            F.coalesce(*(f"bands_of_{level}" for level in PRICE_LEVELS), overall_median)
        )
        markup = sum(coalesce_zero(f"bands_of_{factor}") for factor in MARKUP_FACTORS)
        price = F.exp((median + 0.5 + markup) / BANDS_PER_LOG_UNIT)
        estimate = (price * F.col("units_sold")).alias("estimated_revenue")
        return lookup_each(features_df, lookup_tables).select(*sales.columns, estimate)
