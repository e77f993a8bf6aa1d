"""Where jobs write: under the shared folder the session names."""

from __future__ import annotations

from incident_analytics.workspace import fresh_path, shared_root


def test_paths_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    first, second = fresh_path(spark, "raw"), fresh_path(spark, "raw")
    assert first.startswith(root + "/raw-") and second.startswith(root + "/raw-")
    assert first != second
