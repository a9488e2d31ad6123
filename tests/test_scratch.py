from pathlib import Path
from types import SimpleNamespace

import pytest

from bankloom.scratch import materialize, get_checkpoint_root, temporary_scratch


def get_input_folder(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_materialize_writes_to_checkpoint_dir(spark):
    assert get_input_folder(materialize(spark.range(3))).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_scratch_removes_only_dirs_created_in_context(spark):
    existing_dir = get_input_folder(materialize(spark.range(3)))
    with pytest.raises(KeyError), temporary_scratch(spark):
        temp_dir = get_input_folder(materialize(spark.range(3)))
        raise KeyError
    assert existing_dir.exists() and not temp_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
