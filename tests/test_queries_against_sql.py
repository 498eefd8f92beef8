"""Verify that every query with a plain SQL equivalent exactly matches the DuckDB result."""

import pytest

from starmart.plain_sql import plain_sql
from starmart.query_index import QUERIES
from tests.sql_checks import DATASETS, comparisons

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def compared(request):
    with comparisons(request, QUERIES) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", DATASETS)
def test_query_matches_reference_sql(compared, folder, name):
    compared[folder, name].result()


def test_branch_report_is_sorted_by_year_then_units_descending(
    spark, like_a_cluster, awkward_folder
):
    rows = QUERIES["units_by_year_branch"](spark, awkward_folder).collect()
    sort_keys = [
        (year is not None, year, units is None, -(units or 0))
        for year, _, units in rows
    ]
    assert sort_keys == sorted(sort_keys)
