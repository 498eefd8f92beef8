import pytest

from starmart.plans.archive import archive_sales
from starmart.plans.warehouse import Warehouse
from starmart.schema import DEALER
from starmart.sources.dataset import STORED_SCHEMAS
from tests.small_star import create_small_dimensions
from tests.support import day, failing_write, create_df, collect_sorted_rows

# In revenue order: May 2020 (two rows), January 2024, March 2024, and an orphan date key.
FACTS = [(14, 21, 31, 43, 1, 1, 1.0)] * 2
FACTS += [
    (12, 21, 31, 42, 2, 1, 2.0),
    (11, 21, 31, 41, 3, 1, 3.0),
    (11, 21, 31, 99, 4, 1, 4.0),
]


@pytest.fixture
def stars(spark, warehouse):
    warehouse.copy_in(
        create_small_dimensions(spark),
        create_df(spark, FACTS, STORED_SCHEMAS["stored_fact"]),
    )
    return warehouse, Warehouse.sandbox(spark)


def collect_revenues(warehouses):
    return [
        [
            revenue
            for (revenue,) in collect_sorted_rows(warehouse.fact.read(), "revenue")
        ]
        for warehouse in warehouses
    ]


def test_archiving_is_incremental_and_idempotent(stars):
    live, archive = stars
    for cutoff in ("2024-01-15", "2024-01-16", "2024-01-16"):
        archive_sales(live, archive, day(cutoff))
    assert collect_revenues(stars) == [[3, 4], [1, 1, 2]]
    assert (live.fact.current.number, archive.fact.current.number) == (2, 1)
    assert collect_sorted_rows(
        archive.dimension(DEALER).read_by_name(), DEALER.key
    ) == [(12,), (14,)]
    assert live.dimension(DEALER).read().count() == 4


def test_retry_after_failed_live_fact_write_creates_no_duplicates(stars):
    with failing_write("fact_sales", write=2):
        archive_sales(*stars, day("2021-01-01"))
    assert collect_revenues(stars) == [[1, 1, 2, 3, 4], [1, 1]]
    archive_sales(*stars, day("2024-02-01"))
    assert collect_revenues(stars) == [[3, 4], [1, 1, 2]]
