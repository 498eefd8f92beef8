import pytest

from starmart.plans.dimensions import load_dimension, restore_dimension
from starmart.plans.key_table import load_keys
from starmart.schema import DEALER, KEYS_PER_RANGE
from starmart.sources.dataset import STORED_SCHEMAS
from starmart.sources.upkeep import compact
from tests.support import failing_write, create_df, collect_sorted_rows

DEALER_NAME_SCHEMA = "dealer_id bigint, dealer_name string, ingested_at timestamp"


@pytest.fixture
def dealers(warehouse):
    return warehouse.dimension(DEALER)


def overwrite_dealer_dimension(table, rows):
    table.replace(create_df(table.spark, rows, STORED_SCHEMAS["stored_dim_dealer"]))


def load(table, rows, **options):
    load_dimension(
        create_df(table.spark, rows, DEALER_NAME_SCHEMA), table, DEALER, **options
    )
    return collect_sorted_rows(table.read_by_name(), *DEALER.columns)


def test_initial_load_uses_latest_name_per_member(dealers):
    rows = [
        (7, "Old", "2024-01-01"),
        (7, "New", "2024-01-02"),
        (7, None, "2024-01-03"),
        (5, "Zed", "2024-01-01"),
        (5, "ash", "2024-01-01"),
        (6, "Named", "2024-01-01"),
        (6, "", "2024-01-02"),
        (9, None, "2024-01-01"),
        (None, "Nobody", "2024-01-01"),
    ]
    assert load(dealers, rows) == [
        (5, "ash", 1),
        (6, "", 2),
        (7, "New", 3),
        (9, None, 4),
    ]


def test_upsert_preserves_existing_rows_and_surrogate_keys(dealers):
    overwrite_dealer_dimension(
        dealers,
        [(1, "Ash", 40), (1, "Asch", 3), (2, "Gone", 5), (3, "Elm", 6), (None, "?", 7)],
    )
    updates = [(1, "Ash"), (3, None), (9, "B"), (8, "A")]
    rows = [(dealer_id, name, "2024-01-01") for dealer_id, name in updates]
    assert load(dealers, rows) == [
        (None, "?", 7),
        (1, "Ash", 3),
        (1, "Ash", 40),
        (2, "Gone", 5),
        (3, None, 6),
        (8, "A", 41),
        (9, "B", 42),
    ]


def test_failed_upsert_leaves_table_unchanged(dealers):
    overwrite_dealer_dimension(dealers, [(1, "Ash", 4)])
    rows = [(1, "Elm", "2024-01-01"), (2, "Oak", "2024-01-01")]
    with failing_write(DEALER.table):
        load(dealers, rows)
    assert collect_sorted_rows(dealers.read_by_name()) == [(1, "Ash", 4)]
    assert load(dealers, rows) == [(1, "Elm", 4), (2, "Oak", 5)]


@pytest.mark.parametrize("partial", [False, True])
def test_repeated_load_commits_no_new_version(dealers, partial):
    rows = [
        (1, "Ash", "2024-01-01"),
        (2, None, "2024-01-01"),
        (None, "x", "2024-01-01"),
    ]
    assert load(dealers, rows, partial=partial) == load(dealers, rows, partial=partial)
    assert dealers.current.number == 0


@pytest.mark.parametrize(
    ("stored", "keys_above", "new_key"),
    [([], 0, 1), ([(1, "Ash", -9)], 0, 1), ([(1, "Ash", 4)], 70, 71), (None, 70, 71)],
)
def test_new_keys_are_positive_and_unused(dealers, stored, keys_above, new_key):
    if stored is not None:
        overwrite_dealer_dimension(dealers, stored)
    loaded = load(dealers, [(2, "Elm", "2024-01-01")], keys_above=keys_above)
    assert loaded[-1] == (2, "Elm", new_key)


def test_surrogate_keys_are_not_reused_after_rollback(dealers):
    load(dealers, [(1, "Ash", "2024-01-01")])
    load(dealers, [(1, "Wrong", "2024-01-02"), (2, "Wrong", "2024-01-02")])
    for _ in range(2):
        restore_dimension(dealers, DEALER, 0)
    assert load(dealers, [(3, "Elm", "2024-01-03")]) == [(1, "Ash", 1), (3, "Elm", 3)]


def test_partial_loads_ignore_stale_names(dealers):
    overwrite_dealer_dimension(
        dealers, [(1, "Stored", 1), (2, "Stored", 2), (3, "Stored", 3)]
    )
    recent_rows = [
        (1, "New", "2024-06-01"),
        (2, None, "2024-06-01"),
        (3, "A", "2024-06-01"),
    ]
    load(dealers, recent_rows, partial=True)
    late_rows = [
        (1, "Old", "2024-01-01"),
        (2, "Only", "2024-01-01"),
        (3, "B", "2024-06-01"),
    ]
    load(dealers, late_rows, partial=True)
    null_name_rows = [(1, None, "2024-12-01")]
    assert load(dealers, null_name_rows, partial=True) == [
        (1, "New", 1),
        (2, "Only", 2),
        (3, "B", 3),
    ]


def test_partial_loads_write_only_new_members_and_partitions_with_renames(dealers):
    def load_and_count_rewritten_files(*rows):
        files_before = set(dealers.read().inputFiles())
        load(dealers, rows, partial=True)
        return len(files_before - set(dealers.read().inputFiles()))

    high_key = 5 * KEYS_PER_RANGE
    overwrite_dealer_dimension(dealers, [(1, "Ash", 1), (2, "Elm", high_key)])
    assert (
        load_and_count_rewritten_files(
            (1, "Ash", "2024-01-01"), (2, "Elm", "2024-01-01")
        )
        == 0
    )
    assert (
        load_and_count_rewritten_files(
            (1, "Ash", "2024-06-01"), (3, "Oak", "2024-06-01")
        )
        == 0
    )
    assert load_and_count_rewritten_files((1, "Late", "2024-03-01")) == 0
    assert load_and_count_rewritten_files((1, "Alder", "2024-07-01")) > 0
    assert load_and_count_rewritten_files((1, "Aspen", "2024-08-01")) == 1
    compact(dealers)
    assert dealers.partitions() == [0, 5] and len(dealers.current.folders) == 2
    expected = [(1, "Aspen", 1), (2, "Elm", high_key), (3, "Oak", high_key + 1)]
    assert collect_sorted_rows(dealers.read_by_name()) == expected


def test_rename_can_be_reapplied_after_failure_or_rollback(dealers):
    load(dealers, [(1, "Ash", "2024-01-01")], partial=True)
    updates = [(1, "Elm", "2024-02-01")]
    with failing_write(DEALER.table):
        load(dealers, updates, partial=True)
    assert load(dealers, updates, partial=True) == [(1, "Elm", 1)]
    restore_dimension(dealers, DEALER, 0)
    assert load(dealers, updates, partial=True) == [(1, "Elm", 1)]


def test_loads_never_drop_catalog_entry_or_expose_extra_columns(
    spark, dealers, monkeypatch
):
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    for dealer_id, partial in enumerate([False, True, False]):
        load(dealers, [(dealer_id, "Ash", "2024-01-01")], partial=partial)
        assert dealers.read_by_name().columns == DEALER.columns
    assert statements and not any("DROP" in statement for statement in statements)


def test_key_table_only_writes_new_ids(spark, warehouse):
    key_table = warehouse.silver_table("keys")
    batches = [[], [30, 10, 10, None], [20, 30, 5], [5]]
    batch_dfs = (create_df(spark, zip(ids), "id bigint") for ids in batches)
    inserted_counts = [load_keys(df, key_table, "id", "key") for df in batch_dfs]
    assert inserted_counts == [0, 2, 2, 0]
    assert collect_sorted_rows(key_table.read(), "key", "id") == [
        (1, 10),
        (2, 30),
        (3, 5),
        (4, 20),
    ]
