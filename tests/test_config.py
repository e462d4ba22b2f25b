"""Session settings and the shared work folder."""

from __future__ import annotations

from subtotals.config import checkpoint_root, output_dir, recommended_conf, shuffle_partitions_for, work_dir


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(10**6) == 200
    assert shuffle_partitions_for(100 * 2**40) == 409_600


def test_recommended_conf_turns_on_adaptive_execution():
    conf = recommended_conf(64)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "64"
    assert conf["spark.sql.session.timeZone"] == "UTC"


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert output_dir(spark, "job") == f"{root}/subtotals/job"
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/subtotals/job/")
