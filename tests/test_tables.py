from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from starmart.sources import files
from starmart.sources.bronze import query_folder
from starmart.sources.tables import VersionedTable
from starmart.sources.upkeep import compact, unused_folders
from tests.support import create_df, get_executed_plan, collect_sorted_rows

SCHEMA = "value int, part int"


@pytest.fixture(params=[None, "part"], ids=["whole", "partitioned"])
def table(request, warehouse):
    return warehouse.gold_table("numbers", request.param)


@pytest.fixture
def partitioned(spark, warehouse):
    table = warehouse.gold_table("numbers", "part")
    table.replace(create_df(spark, [(1, 1), (2, 2), (3, 3)], SCHEMA))
    return table


def test_table_does_not_exist_before_first_load(spark, table):
    assert not table.exists() and not spark.catalog.tableExists(table.name)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_accepts_dataframe_derived_from_same_table(spark, table):
    table.replace(create_df(spark, [(1, 1)], SCHEMA))
    original_df = table.read()
    table.replace(original_df.selectExpr("value + 1 AS value", "part"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read_by_name())
        == [(2, 1)]
    )
    assert collect_sorted_rows(original_df) == [(1, 1)]


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(create_df(spark, [(1, 1)], SCHEMA))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('disk lost'), int(id)) AS value", "1 AS part"
    )
    with pytest.raises(Exception, match="disk lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(VersionedTable.named(spark, table.name).read()) == [
        (1, 1)
    ]
    assert collect_sorted_rows(table.read_by_name()) == [(1, 1)]


def test_restore_commits_old_snapshot_as_new_version(spark, table):
    for value in (1, 2):
        table.replace(create_df(spark, [(value, 1)], SCHEMA), notes={"last": value})
    table.restore(0)
    assert [
        collect_sorted_rows(table.read(version), "value") for version in range(3)
    ] == [[(1,)], [(2,)], [(1,)]]
    assert collect_sorted_rows(table.read_by_name()) == [(1, 1)]
    assert table.current.notes == {"last": 1}


def test_empty_table_preserves_schema(spark, table):
    table.replace(create_df(spark, [], SCHEMA))
    for df in (table.read(), table.read_by_name()):
        assert df.dtypes == [("value", "int"), ("part", "int")] and df.isEmpty()


def test_replace_partitions_does_not_rewrite_other_partitions(spark, partitioned):
    original_files = partitioned.read(partitions=[1]).inputFiles()
    partitioned.replace_partitions(create_df(spark, [(20, 2)], SCHEMA), [2, 3])
    assert collect_sorted_rows(partitioned.read_by_name()) == [(1, 1), (20, 2)]
    assert partitioned.read(partitions=[1]).inputFiles() == original_files


def test_older_partitions_are_read_with_evolved_schema(spark, partitioned):
    evolved_df = create_df(
        spark, [(2**40, "new", 2)], "value bigint, note string, part int"
    )
    partitioned.replace_partitions(evolved_df, [2, 3])
    expected = [(1, None, 1), (2**40, "new", 2)]
    assert (
        collect_sorted_rows(partitioned.read())
        == collect_sorted_rows(partitioned.read_by_name())
        == expected
    )


def test_filter_on_catalog_table_prunes_partitions(partitioned):
    plan = get_executed_plan(partitioned.read_by_name().filter("part = 2"))
    assert "DataFilters: []" in plan and "PartitionFilters: []" not in plan


def test_append_rejects_missing_column(spark, partitioned):
    with pytest.raises(ValueError, match="value"):
        partitioned.append(create_df(spark, [(4,)], "part int"))


def test_append_rejects_narrower_column_type(spark, partitioned):
    with pytest.raises(ValueError, match="value is int, not smallint"):
        partitioned.append(create_df(spark, [(4, 4)], "value smallint, part int"))


def test_staged_loads_are_visible_only_after_publish_and_exclude_audit_columns(
    spark, partitioned
):
    first_load = partitioned.stage(
        create_df(spark, [(20, 2, "new")], f"{SCHEMA}, why string"), ["why"]
    )
    second_load = partitioned.stage(create_df(spark, [(40, 4)], SCHEMA))
    assert collect_sorted_rows(partitioned.read_load(first_load), "value", "why") == [
        (20, "new")
    ]
    assert collect_sorted_rows(partitioned.read_by_name()) == [(1, 1), (2, 2), (3, 3)]
    partitioned.publish(first_load, second_load, replacing=first_load.partitions)
    assert collect_sorted_rows(partitioned.read_by_name()) == [
        (1, 1),
        (3, 3),
        (20, 2),
        (40, 4),
    ]
    assert collect_sorted_rows(partitioned.read_except(first_load)) == [
        (1, 1),
        (3, 3),
        (40, 4),
    ]


def test_publish_fails_on_concurrent_commit(spark, partitioned):
    stale_load = partitioned.stage(create_df(spark, [(4, 4)], SCHEMA))
    VersionedTable.named(spark, partitioned.name).append(
        create_df(spark, [(5, 5)], SCHEMA)
    )
    with pytest.raises(FileExistsError):
        partitioned.publish(stale_load, replacing=())
    assert partitioned.partitions() == [1, 2, 3, 5]


def test_compaction_merges_appends_and_leaves_their_folders_unreferenced(
    spark, partitioned
):
    partitioned.append(create_df(spark, [(4, 2)], SCHEMA), notes={"batch": 1})
    appended_folder = partitioned.current.folders[-1].partition("/")[0]
    compact(partitioned)
    assert collect_sorted_rows(partitioned.read_by_name()) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 2),
    ]
    assert len(partitioned.current.folders) == 3 and partitioned.current.notes == {
        "batch": 1
    }
    assert unused_folders(partitioned) == [f"{partitioned.root}/{appended_folder}"]
    assert unused_folders(partitioned, keep_versions=2) == []


def test_replace_preserves_unrelated_files_at_table_location(spark, tmp_path):
    unrelated_file = tmp_path / "it's here" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    table = VersionedTable(spark, str(unrelated_file.parent))
    for value in (1, 2):
        table.replace(create_df(spark, [(value, 1)], SCHEMA))
    assert unrelated_file.exists()
    assert collect_sorted_rows(
        query_folder(spark, f"{table.root}/{table.current.folders[0]}")
    ) == [(2, 1)]


def test_replace_raises_on_catalog_name_conflict(spark, table):
    create_df(spark, [(7, 7)], SCHEMA).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="taken"):
        table.replace(create_df(spark, [(1, 1)], SCHEMA))
    assert collect_sorted_rows(spark.table(table.name)) == [(7, 7)]


def test_opening_unknown_table_name_raises(spark, table):
    with pytest.raises(PySparkException):
        VersionedTable.named(spark, table.name)


def test_version_file_cannot_be_overwritten(spark, partitioned):
    path = f"{partitioned.root}/_versions/0.json"
    original_text = Path(urlparse(path).path).read_text()
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "{}")
    assert files.read_text(spark, path) == original_text
    assert VersionedTable.named(spark, partitioned.name).current.number == 0
