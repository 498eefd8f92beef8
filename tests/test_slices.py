import random
from decimal import Decimal
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings, strategies
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.slices import (
    SLICE_COLUMN,
    GroupSum,
    Neighbour,
    RunningSum,
    with_running_total,
    partition_into_slices,
    number_rows,
    with_sliced_windows,
)
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=strategies.sets(strategies.text(max_size=4), max_size=60))
def test_row_numbers_are_consecutive_in_sort_order(spark, texts):
    df = create_df(spark, [(text,) for text in texts], "text string").repartition(3)
    numbered_df, count = number_rows(df, ["text"], "number")
    assert count == len(texts)
    assert collect_sorted_rows(numbered_df, "number", "text") == list(
        enumerate(sorted(texts), 1)
    )


def test_running_totals_are_exact_across_slices(spark):
    amounts = [
        Decimal(random.Random(n).randrange(-(10**13), 10**13)) / 100 for n in range(200)
    ]
    df = create_df(spark, enumerate(amounts), "n int, amount decimal(14,2)")
    expected = [
        (n, running_total, sum(amounts))
        for n, running_total in enumerate(accumulate(amounts), 1)
    ]
    assert (
        collect_sorted_rows(
            with_running_total(df, ["n"], "amount"), "place", "running", "total"
        )
        == expected
    )


@pytest.fixture
def grouped(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, None, 1, 1, 1, rng.randrange(40)]),
            n,
            rng.choice([None, 2, 5]),
        )
        for n in range(900)
    ]
    return create_df(spark, rows, "member int, n int, value int")


def test_large_group_is_partitioned_into_balanced_slices(grouped):
    sizes_df = (
        partition_into_slices(grouped, ["member", "n"]).groupBy(SLICE_COLUMN).count()
    )
    assert max(size for _, size in collect_sorted_rows(sizes_df)) < 900 / 4


@pytest.mark.parametrize("kept", ["true", "n < 100 OR n > 800"])
def test_sliced_windows_match_native_window_functions(grouped, kept):
    window = Window.partitionBy("member").orderBy("n")
    expected_df = grouped.filter(kept).select(
        "*",
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.sum("value").over(Window.partitionBy("member")),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    actual_df = with_sliced_windows(
        partition_into_slices(grouped, ["member", "n"]).filter(kept),
        ["member"],
        ["n"],
        running=RunningSum("value"),
        total=GroupSum("value"),
        before=Neighbour("value"),
        after=Neighbour("value", following=True),
    )
    assert collect_sorted_rows(actual_df.drop(SLICE_COLUMN)) == collect_sorted_rows(
        expected_df
    )
