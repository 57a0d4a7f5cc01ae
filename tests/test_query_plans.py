"""Tests for the physical plan and scratch storage properties that jobs rely on to scale."""

from types import SimpleNamespace

import pytest

from sparkwrangle import storage
from sparkwrangle.plans import runs


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert file.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "stage")
