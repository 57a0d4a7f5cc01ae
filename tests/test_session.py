"""Tests for concurrent actions, temporary config overrides and marker files."""

import threading

import pytest

from sparkwrangle import storage
from sparkwrangle.session import changed_settings, run_concurrently


def test_actions_run_concurrently_and_inherit_job_group(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def action():
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "night")
    try:
        assert run_concurrently(spark, action, action) == ["night", "night"]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_other_actions_finish_before_error_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "sparkwrangle.unset": "x"}
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(KeyError), changed_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_marker_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "done" / "шаг.json")
    storage.write_marker(spark, path, {"key": ["я", 2**63]})
    with pytest.raises(FileExistsError):
        storage.write_marker(spark, path, {})
    assert storage.read_marker(spark, path) == {"key": ["я", 2**63]}
