"""Compute a monthly price index adjusted for changes in model mix.

Fits ``ln(price) = model effect + month effect`` by least squares. Spark removes the model fixed
effects by demeaning each model's log prices, which leaves one equation per month regardless of the
number of sales and models.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import number_array
from starmart.functions.sales import has_valid_price, unit_price
from starmart.functions.vectors import sparse_vector
from starmart.sources.scratch import materialize


@dataclass(frozen=True)
class NormalEquations:
    """Sparse normal equations for the month effects, in coordinate (COO) format.

    ``month`` and ``other`` index pairs of months that share a model, and ``ties`` holds their edge
    weights. ``centred`` is the right-hand side: each month's sum of demeaned log prices.
    """

    month: np.ndarray
    other: np.ndarray
    ties: np.ndarray
    centred: np.ndarray

    def from_others(self, values: np.ndarray) -> np.ndarray:
        """For each month, sum the other months' values weighted by ``ties``."""
        return np.bincount(
            self.month, self.ties * values[self.other], len(self.centred)
        )


def _build_normal_equations(
    model_month_df: DataFrame, num_months: int
) -> NormalEquations:
    """Build the equations from one row per model and month.

    Each model's array has at most one entry per month. Only month pairs that share a model are
    collected to the driver.
    """
    shares = F.expr("transform(cells.sales, sold -> sold / sales)")
    share_per_month = sparse_vector(num_months, F.col("cells.position"), shares)
    arrow_table = (
        model_month_df.groupBy("model_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, sales, log_prices))) AS cells"
            ),
            F.expr("sum(sales) AS sales"),
            F.expr("sum(log_prices) / sum(sales) AS mean"),
        )
        .select("cells", "mean", share_per_month.alias("shares"))
        .select("mean", "shares", F.inline("cells"))
        .groupBy("position")
        .agg(
            Summarizer.sum(F.col("shares"), weightCol=F.expr("double(sales)")).alias(
                "ties"
            ),
            F.expr("sum(log_prices - sales * mean) AS centred"),
        )
        .withColumn(
            "ties", F.transform(vector_to_array("ties"), lambda x, i: F.struct(i, x))
        )
        .withColumn(
            "ties", F.col("ties").cast("array<struct<other: int, tie: double>>")
        )
        .withColumn(
            "ties",
            F.expr("filter(ties, each -> each.tie > 0 AND each.other <> position)"),
        )
        .toArrow()
        .sort_by("position")
    )
    edges = arrow_table["ties"].combine_chunks()
    columns = (
        edges.value_parent_indices(),
        *edges.flatten().flatten(),
        arrow_table["centred"],
    )
    return NormalEquations(*(column.to_numpy() for column in columns))


def _solve_month_effects(
    equations: NormalEquations, unknown_mask: np.ndarray
) -> np.ndarray:
    """Solve for the unknown month effects using Jacobi-preconditioned conjugate gradients."""
    diagonal = np.where(
        unknown_mask, equations.from_others(np.ones(len(unknown_mask))), 1
    )
    effects = np.zeros(len(unknown_mask))
    residual = equations.centred * unknown_mask
    direction = residual / diagonal
    error = residual @ (residual / diagonal)
    for _ in range(10 * len(unknown_mask)):
        if error < 1e-28:
            break
        matvec = (
            diagonal * direction - equations.from_others(direction)
        ) * unknown_mask
        step = error / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return effects


def _compute_index_values(equations: NormalEquations, base: int) -> list[float | None]:
    """Compute the index for months in the base month's connected component; None for the rest."""
    visited = frontier = is_base = np.arange(len(equations.centred)) == base
    while frontier.any():
        frontier = (equations.from_others(frontier) > 0) & ~visited
        visited = visited | frontier
    effects = _solve_month_effects(equations, visited & ~is_base)
    return [
        float(100 * np.exp(effect)) if connected else None
        for effect, connected in zip(effects, visited)
    ]


def price_index(sales: DataFrame) -> DataFrame:
    """Return the monthly price index, using the month with the most sales as the base (100).

    The index is null for months that are not connected to the base through shared models.
    """
    model_month_df = materialize(
        sales.filter(
            has_valid_price() & F.expr("model_id IS NOT NULL AND date_id IS NOT NULL")
        )
        .groupBy("model_id", F.trunc("date_id", "month").alias("sale_month"))
        .agg(
            F.count("*").alias("sales"), F.sum(F.log(unit_price())).alias("log_prices")
        )
    )
    monthly_df = model_month_df.groupBy("sale_month").agg(
        F.sum("sales").alias("row_count")
    )
    month_counts = sorted(
        monthly_df.select(F.unix_date("sale_month"), "row_count").collect()
    )
    if not month_counts:
        return monthly_df.withColumn("price_index", F.lit(None).cast("double"))

    months, counts = zip(*month_counts)
    one_based_position = F.array_position(
        number_array(months, "int"), F.unix_date("sale_month")
    )
    position = (one_based_position - 1).cast("int")
    equations = _build_normal_equations(
        model_month_df.withColumn("position", position), len(months)
    )
    values = _compute_index_values(equations, base=counts.index(max(counts)))
    return monthly_df.withColumn(
        "price_index", F.get(number_array(values, "double"), position)
    )
