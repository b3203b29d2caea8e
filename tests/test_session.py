from meterflow.session import checkpoint_root, join_path, work_dir


def test_work_folders_live_under_the_shared_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
    assert join_path("s3://bucket/base/", "t", "u") == "s3://bucket/base/t/u"


def test_session_runs_in_utc_with_adaptive_execution(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
