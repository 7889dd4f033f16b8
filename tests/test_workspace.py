from pathlib import Path
from types import SimpleNamespace

import pytest

from tastewatch.workspace import (
    SHARED_FOLDER_SETTING,
    run_in_parallel,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    def create_folder():
        return Path(create_scratch_folder(spark, "test").removeprefix("file:"))

    unscoped_folder = create_folder()
    with pytest.raises(InterruptedError), scratch_scope():
        scoped_folders = [create_folder(), *run_in_parallel(spark, [create_folder])]
        assert all(folder.exists() for folder in scoped_folders)
        raise InterruptedError
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )
