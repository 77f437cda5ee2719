"""Job folders are stable across sessions, so restarted jobs find their
earlier output, and carry the library version."""

from __future__ import annotations

from tabwright import __version__
from tabwright.session import job_path, shared_dir


def test_job_path_is_stable_and_versioned(spark, tmp_path):
    a = job_path(spark, "some_job", "table", str(tmp_path))
    b = job_path(spark, "some_job", "table", str(tmp_path) + "/")
    assert a == b
    assert f"/tabwright-{__version__}/some_job/" in a
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = shared_dir(spark)
    if configured:
        assert root == configured.rstrip("/")
    # Spark checkpoints into a per-application sub-folder of the root
    assert spark.sparkContext.getCheckpointDir().startswith(root) or spark.sparkContext.getCheckpointDir().startswith("file:" + root)
