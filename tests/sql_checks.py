"""Compare queries with their reference SQL concurrently, since one query leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from starmart.plain_sql import plain_sql
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, get_data_dir

DATASETS = ("sample", "awkward_without_broadcasts", "empty")
MAX_CONCURRENCY = 6


@contextmanager
def comparisons(
    request: pytest.FixtureRequest, queries: Mapping[str, Callable]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit a comparison for each selected test in the module parametrized by folder and name."""
    spark = request.getfixturevalue("spark")
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(key, value)
    inputs = {
        "sample": (spark, get_data_dir("sf0.01")),
        "awkward_without_broadcasts": (
            cluster_like_session,
            request.getfixturevalue("awkward_folder"),
        ),
        "empty": (spark, request.getfixturevalue("empty_folder")),
    }

    def compare(folder: str, name: str) -> None:
        session, path = inputs[folder]
        assert_matches_sql(queries[name](session, path), plain_sql(queries[name]), path)

    tests = (test for test in request.session.items if test.module is request.module)
    cases = [test.callspec.params for test in tests if "folder" in test.fixturenames]
    pool = ThreadPoolExecutor(MAX_CONCURRENCY)
    try:
        yield {
            (case["folder"], case["name"]): pool.submit(compare, **case)
            for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
