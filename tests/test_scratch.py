from types import SimpleNamespace

import pytest

from starmart.session import run_concurrently
from starmart.sources import files
from starmart.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_path,
    scratch_scope,
)


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None)
        or scratch_path(spark, "x").rpartition("/")[0]
    )
    written_files = materialize(spark.range(3)).inputFiles()
    assert written_files and all(shared_dir in path for path in written_files)


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        written_files = scoped_df.inputFiles()
    assert written_files and not any(
        files.exists(spark, path) for path in written_files
    )
    assert unscoped_df.count() == 3


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(cluster_session, "rows")
