from types import SimpleNamespace

import pytest

from touchline.session import new_scratch_path, get_shared_folder


def make_cluster_session_stub(conf: dict[str, str]) -> SimpleNamespace:
    """Build a minimal cluster SparkSession stub for testing scratch directory selection."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_scratch_path(spark, "step").startswith("hdfs:///shared/step-")
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared"


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session_stub({}))
