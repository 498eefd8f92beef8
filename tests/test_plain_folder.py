"""Test the plain Parquet folders used for silver and the export by reading them directly by path."""

from datetime import date

import pytest

from starmart.plans.compaction import compact_silver, files_by_month
from starmart.plans.silver import add_delivery, build_silver, to_silver
from starmart.sources import files
from starmart.sources.plain_folder import PlainFolder
from tests.awkward import INCREMENT_SCHEMA
from tests.support import create_df, collect_sorted_rows, make_sale


@pytest.fixture
def silver(spark, tmp_path):
    return PlainFolder(spark, str(tmp_path / "it's silver"))


def read_rows_by_path(folder, *columns):
    return collect_sorted_rows(folder.spark.read.parquet(folder.root), *columns)


def expect_failure_after_moves(num_moves, monkeypatch):
    original_move_in_order = files.move_in_order

    def move_then_fail(spark, folder, planned_moves):
        original_move_in_order(spark, folder, planned_moves[:num_moves])
        monkeypatch.undo()
        raise ConnectionError

    monkeypatch.setattr(files, "move_in_order", move_then_fail)
    return pytest.raises(ConnectionError)


def test_path_contains_single_copy_with_merged_schema_after_each_load(spark, silver):
    for _ in range(2):
        build_silver(create_df(spark, [make_sale(1)]), silver)
    assert read_rows_by_path(silver, "sale_id") == [(1,)]
    evolved_df = to_silver(
        create_df(spark, [make_sale(2, warranty_months=24)], INCREMENT_SCHEMA)
    )
    add_delivery(evolved_df, silver, "wider")
    add_delivery(
        evolved_df.withColumnRenamed("warranty_months", "doors"), silver, "wider still"
    )
    actual = read_rows_by_path(silver, "sale_id", "warranty_months", "doors")
    assert actual == [(1, None, None), (2, None, 24), (2, 24, None)]
    build_silver(create_df(spark, [make_sale(3)]), silver)
    assert read_rows_by_path(silver) == collect_sorted_rows(
        to_silver(create_df(spark, [make_sale(3)]))
    )
    assert len(silver.retired_folders()) == 3 and len(silver.retired_folders(3)) == 1


def test_failed_write_preserves_existing_rows(spark, silver):
    silver.replace(spark.range(1))
    with pytest.raises(Exception, match="disk lost"):
        silver.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk lost'), id) AS id")
        )
    assert read_rows_by_path(silver) == [(0,)]


@pytest.mark.parametrize("moves", [0, 1])
def test_interrupted_swap_is_completed_on_next_access(
    spark, silver, monkeypatch, moves
):
    silver.replace(spark.range(1))
    with expect_failure_after_moves(moves, monkeypatch):
        silver.replace(spark.range(5, 6))
    assert (
        collect_sorted_rows(PlainFolder(spark, silver.root).read())
        == read_rows_by_path(silver)
        == [(5,)]
    )


def test_replace_overwrites_another_jobs_table_but_rejects_non_table_folder(
    spark, silver, tmp_path
):
    spark.range(3).write.parquet(silver.root)
    with pytest.raises(FileExistsError, match="another job"):
        silver.append(spark.range(1))
    silver.replace(spark.range(1))
    assert (
        read_rows_by_path(silver) == [(0,)]
        and spark.read.parquet(*silver.retired_folders()).count() == 3
    )
    (tmp_path / "home").mkdir()
    (tmp_path / "home" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        PlainFolder(spark, str(tmp_path / "home")).replace(spark.range(1))


@pytest.fixture
def in_small_files(spark, silver):
    for batch_name, days in {
        "a": ["01-30"],
        "b": ["01-31", "02-01"],
        "c": ["03-01"],
    }.items():
        rows = [
            make_sale(ingested_at=f"2024-{day} 23:30")
            for day in days
            for _ in range(50)
        ]
        add_delivery(to_silver(create_df(spark, rows)).coalesce(1), silver, batch_name)
    return silver


def count_files_per_month(silver):
    return [
        count
        for _, count in collect_sorted_rows(
            files_by_month(silver).groupBy("load_month").count()
        )
    ]


def test_compaction_preserves_rows_and_skips_already_compact_months(
    spark, in_small_files, monkeypatch
):
    original_rows, (*_, march_file) = read_rows_by_path(
        in_small_files
    ), collect_sorted_rows(files_by_month(in_small_files))
    with expect_failure_after_moves(3, monkeypatch):
        compact_silver(in_small_files)
    silver = PlainFolder(spark, in_small_files.root)
    assert compact_silver(silver) == 0
    assert read_rows_by_path(silver) == original_rows and count_files_per_month(
        silver
    ) == [1, 1, 1]
    assert march_file[0] == date(2024, 3, 1) and march_file in collect_sorted_rows(
        files_by_month(silver)
    )


def test_compaction_keeps_multiple_files_for_month_far_above_target_size(
    in_small_files,
):
    original_rows = read_rows_by_path(in_small_files)
    assert compact_silver(in_small_files, target_bytes=1000) == 1
    assert (
        min(count_files_per_month(in_small_files)[:2]) > 1
        and read_rows_by_path(in_small_files) == original_rows
    )
    assert compact_silver(in_small_files, target_bytes=1000) == 0
