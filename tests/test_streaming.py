from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmart.operators.star import with_dimension_attributes
from starmart.plans.star_job import stop_after
from starmart.schema import DEALER, PERIOD
from starmart.sources.tables import VersionedTable
from starmart.streaming.batches import Schedule, read_sales_stream
from starmart.streaming.reports import keep_branch_units, keep_sliding_sales
from starmart.streaming.silver import drop_redeliveries, ingest_silver
from starmart.streaming.star import load_star, resolve_or_hold, upsert_dimension
from tests.small_star import create_small_dimensions
from tests.support import day, create_df, collect_sorted_rows, make_sale, write_file


class LandingZoneStream:
    """A landing directory and a file stream over it that restarts from the same checkpoint on each run."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder / "landing"
        self.files = 0
        self.schedule = Schedule(str(folder / "progress"))

    def add(self, *rows):
        self.files += 1
        write_file(self.folder / f"{self.files}.parquet", rows)

    def run(self, job, *targets, **options):
        stream_df = read_sales_stream(self.spark, str(self.folder), files_per_batch=1)
        job(stream_df, *targets, self.schedule, **options).awaitTermination()


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZoneStream(spark, tmp_path)


@pytest.fixture
def run_and_crash(landing, monkeypatch):
    """Return a stream runner that fails after the table commit but before Spark checkpoints the batch."""
    original_commit = VersionedTable._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise ConnectionError

    def run(job, *targets):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "_commit", commit_and_crash)
            landing.run(job, *targets)

    return run


def test_ingest_silver_processes_files_once_and_is_noop_without_new_files(
    spark, landing, tmp_path
):
    silver_path = tmp_path / "silver"
    for rows in ([make_sale(1), make_sale(1)], [make_sale(2, units_sold=0)]):
        landing.add(*rows)
        landing.run(ingest_silver, str(silver_path))
    written_paths = set(silver_path.rglob("*"))
    landing.run(ingest_silver, str(silver_path))
    assert set(silver_path.rglob("*")) == written_paths
    actual = collect_sorted_rows(
        spark.read.parquet(str(silver_path)), "sale_id", "unit_price"
    )
    assert actual == [(1, 100.0), (1, 100.0), (2, None)]


def test_deduplicates_across_restarts_and_keeps_corrections(spark, landing, tmp_path):
    output_path = str(tmp_path / "output")
    landing.add(*[make_sale(1)] * 50, make_sale(2, channel=None, remarks="x"))
    landing.run(drop_redeliveries, output_path)
    assert spark.read.parquet(output_path).count() == 2
    landing.add(
        make_sale(1, ingested_at="2031-01-01"),
        make_sale(1, remarks=""),
        make_sale(2, channel="x"),
    )
    landing.run(drop_redeliveries, output_path)
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "sale_id", "channel", "remarks"
    ) == [
        (1, "showroom", None),
        (1, "showroom", ""),
        (2, None, "x"),
        (2, "x", None),
    ]


def test_upsert_preserves_names_and_keys_on_late_or_replayed_files(
    landing, warehouse, run_and_crash
):
    dealers = warehouse.dimension(DEALER)
    landing.add(make_sale(dealer_id=5, dealer_name="New"))
    run_and_crash(upsert_dimension, dealers, DEALER)
    landing.add(
        make_sale(dealer_id=5, dealer_name="Old", ingested_at="2020-01-01"),
        make_sale(dealer_id=1),
    )
    landing.run(upsert_dimension, dealers, DEALER)
    assert collect_sorted_rows(dealers.read_by_name(), *DEALER.columns) == [
        (1, "Ash Motors", 2),
        (5, "New", 1),
    ]


def test_star_stream_resumes_between_dimension_and_fact_loads(landing, warehouse):
    landing.add(make_sale(1), make_sale(1))
    with pytest.raises(StreamingQueryException, match="JobStopped"):
        landing.run(load_star, warehouse, after_step=stop_after(DEALER.table))
    assert warehouse.dimension(DEALER).exists() and not warehouse.fact.exists()
    landing.add(
        make_sale(2, dealer_name="Ash Group", ingested_at="2025-01-01", model_id=None)
    )
    landing.run(load_star, warehouse)
    fact_df = with_dimension_attributes(
        warehouse.fact.read_by_name(), warehouse.read_dimensions()
    )
    actual = collect_sorted_rows(fact_df, DEALER.key, "dealer_name", "model_category")
    assert actual == [
        (1, "Ash Group", None),
        (1, "Ash Group", "Alfa"),
        (1, "Ash Group", "Alfa"),
    ]


def test_early_arriving_facts_are_held_as_full_rows_exactly_once(
    landing, warehouse, run_and_crash
):
    spark = warehouse.spark
    dimensions = create_small_dimensions(spark)
    fact = warehouse.fact
    pending = warehouse.silver_table("held")
    unmatched_sale = make_sale(
        3, dealer_id=77, date_id="2030-01-01", remarks="new site"
    )
    landing.add(make_sale(1), make_sale(2, dealer_id=None), unmatched_sale)
    run_and_crash(resolve_or_hold, dimensions, fact, pending)
    landing.run(resolve_or_hold, dimensions, fact, pending)
    assert collect_sorted_rows(fact.read(), "sale_id", DEALER.key) == [
        (1, 11),
        (2, None),
    ]
    expected_df = create_df(spark, [unmatched_sale])
    assert collect_sorted_rows(
        pending.read(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(pending.read(), "waiting_for") == [("date,dealer",)]


def test_replayed_batch_is_not_counted_twice(landing, warehouse, run_and_crash):
    report = warehouse.gold_table("units", PERIOD)
    landing.add(
        make_sale(units_sold=2),
        make_sale(sale_year=None, branch_name=None, units_sold=None),
    )
    run_and_crash(keep_branch_units, report)
    landing.add(make_sale(units_sold=-5), make_sale(sale_year=24))
    landing.run(keep_branch_units, report)
    actual = collect_sorted_rows(report.read_by_name().drop(PERIOD))
    assert actual == [
        (None, None, None, 1),
        (24, "North", 1, 1),
        (2024, "North", -3, 2),
    ]


def test_second_stream_to_same_table_is_not_treated_as_replay(
    spark, warehouse, tmp_path
):
    report = warehouse.gold_table("units", PERIOD)
    for source in ("east", "west"):
        landing = LandingZoneStream(spark, tmp_path / source)
        landing.add(make_sale())
        landing.run(keep_branch_units, report)
    assert collect_sorted_rows(report.read(), "row_count") == [(2,)]
    assert not any(str(tmp_path) in stream_key for stream_key in report.current.notes)


def test_far_future_event_date_does_not_close_earlier_windows(landing, warehouse):
    report = warehouse.gold_table("sliding", PERIOD)
    landing.add(
        make_sale(date_id="2099-12-31"), make_sale(ingested_at="2024-04-03 23:59:59")
    )
    landing.add(
        make_sale(ingested_at="2024-04-04"),
        make_sale(date_id="2024-03-10"),
        make_sale(date_id=None),
    )
    landing.run(keep_sliding_sales, report)
    windows_df = report.read(partitions=[2024])
    actual = collect_sorted_rows(
        windows_df, "period_start", "row_count", "revenue", "late_rows"
    )
    mondays = ("2024-02-12", "2024-02-19", "2024-02-26", "2024-03-04")
    assert actual == [(day(monday), 2, 200, 1) for monday in mondays]
