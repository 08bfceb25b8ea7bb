"""Session helpers: settings are only filled in, and work goes under the checkpoint folder."""

from sluice.session import RECOMMENDED_CONF, configure, new_run_folder, shared_root


def test_configure_keeps_what_the_session_set(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    configure(spark)
    for key in RECOMMENDED_CONF:
        assert spark.conf.get(key) is not None
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_run_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert first != second
    assert first.startswith(root + "/x-")
