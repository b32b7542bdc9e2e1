"""Where jobs write: the session's work folder and per-data-folder run folders."""

from pesolens.session import WORKSPACE_CONF, run_dir, workspace


def test_workspace_follows_the_session_setting(spark):
    base = spark.conf.get(WORKSPACE_CONF)
    assert workspace(spark, "a", "b") == f"{base.rstrip('/')}/a/b"


def test_run_dirs_are_stable_and_separate_per_data_folder(spark):
    a1 = run_dir(spark, "/data/x", "staging")
    a2 = run_dir(spark, "/data/x/", "staging")
    b = run_dir(spark, "/data/y", "staging")
    assert a1 == a2 and a1 != b and a1.endswith("/staging")
