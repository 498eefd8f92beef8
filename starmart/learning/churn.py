"""Predict churn: the probability that an active dealer sends no sales in the next six months.

Dealer features are computed as quarterly snapshots going back to the start of the data. A logistic
regression is trained on the snapshots whose six-month label window falls entirely before the
cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_number, utc_day
from starmart.sources.scratch import materialize

CHURN_WINDOW_MONTHS = 6
MONTHS_BETWEEN_SNAPSHOTS = 3

FEATURES = (
    "log1p(last_month_rows)",
    "log1p(last_quarter_rows)",
    "log1p(recent_rows)",
    "log1p(earlier_rows)",
    "log1p(silent_days)",
    # Expected row count over the inactive period, at the dealer's recent rate.
    "log1p(silent_days * recent_rows / 182)",
)

REGULARISATION = 0.002


def _build_snapshots(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build snapshots of active dealers at the cutoff (``lookback`` 0) and at earlier dates."""
    ingest_date = utc_day("ingested_at")
    cutoff_col = F.lit(cutoff)

    def row_count_sql(start: int, end: int) -> str:
        return f"sum(if(month + lookback BETWEEN {start} AND {end}, row_count, 0))"

    last_seen = F.max(F.expr("if(month + lookback < 0, last_day, NULL)"))
    # Each month feeds the next year's snapshot features and the previous six months' labels.
    lookbacks = F.sequence(
        -2 * CHURN_WINDOW_MONTHS - F.col("month"),
        CHURN_WINDOW_MONTHS - 1 - F.col("month"),
    )
    return (
        sales.filter("dealer_id IS NOT NULL")
        .groupBy(
            "dealer_id",
            (month_number(ingest_date) - month_number(cutoff_col)).alias("month"),
        )
        .agg(F.count("*").alias("row_count"), F.max(ingest_date).alias("last_day"))
        .withColumn("lookback", F.explode(lookbacks))
        .filter(f"lookback % {MONTHS_BETWEEN_SNAPSHOTS} = 0")
        .filter(f"lookback = 0 OR lookback >= {CHURN_WINDOW_MONTHS}")
        .groupBy("dealer_id", "lookback")
        .agg(
            F.expr(f"{row_count_sql(-1, -1)} AS last_month_rows"),
            F.expr(f"{row_count_sql(-3, -1)} AS last_quarter_rows"),
            F.expr(f"{row_count_sql(-CHURN_WINDOW_MONTHS, -1)} AS recent_rows"),
            F.expr(
                f"{row_count_sql(-2 * CHURN_WINDOW_MONTHS, -CHURN_WINDOW_MONTHS - 1)} AS earlier_rows"
            ),
            F.datediff(F.add_months(cutoff_col, -F.col("lookback")), last_seen).alias(
                "silent_days"
            ),
            F.expr(f"{row_count_sql(0, CHURN_WINDOW_MONTHS - 1)} = 0 AS churned"),
        )
        .filter("recent_rows > 0")
    )


def _fit_churn_model(labelled_df: DataFrame) -> Column:
    """Fit the model and return a churn probability expression, constant if all labels are equal."""
    num_churned, total = labelled_df.selectExpr("count_if(churned)", "count(*)").first()
    if num_churned in (0, total):
        return F.lit((num_churned + 1) / (total + 2))
    features = array_to_vector(F.expr(f"array({', '.join(FEATURES)})"))
    train_df = labelled_df.select(
        features.alias("features"), F.expr("double(churned) AS label")
    )
    # With so few features, Newton's method needs far fewer passes than a gradient method.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, tol=1e-3
    )
    model = estimator.fit(train_df)
    terms = (
        f"{weight:e}D * {feature}"
        for weight, feature in zip(model.coefficients, FEATURES)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:e}D + {' + '.join(terms)})))")


def churn_scores(sales: DataFrame, cutoff: date) -> DataFrame:
    """Score dealers active in the six months before ``cutoff``, which must be the first of a month.

    Only rows ingested before the cutoff affect ``churn_score``. ``churned`` is the actual outcome.
    """
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}")
    snapshots = materialize(_build_snapshots(sales, cutoff))
    churn_probability = _fit_churn_model(snapshots.filter("lookback > 0"))
    return snapshots.filter("lookback = 0").select(
        "dealer_id", "recent_rows", "churned", churn_probability.alias("churn_score")
    )
