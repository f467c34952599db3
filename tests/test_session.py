"""Jobs write under the session's shared folder, one new folder per run."""

from __future__ import annotations

from regiopanel.session import job_folder, shared_root


def test_shared_root_is_the_sessions_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = job_folder(spark, "panel"), job_folder(spark, "panel")
    assert a != b and a.startswith(f"{root}/panel/") and b.startswith(f"{root}/panel/")
