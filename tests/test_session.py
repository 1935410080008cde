"""Session settings: product rules compile leniently in UTC, and the caller's settings come back."""

from rivulet.operators.rules import apply_rules
from rivulet.session import PRODUCT_SQL_CONF, new_run_dir, shared_root, sql_conf


def test_rules_keep_their_settings_and_the_session_is_restored(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        df = spark.createDataFrame([("2026-03-01T23:30:00",), ("03/14/2026 10:15",)], "t STRING")
        with sql_conf(spark, PRODUCT_SQL_CONF):
            out = apply_rules(df, ["CAST(t AS TIMESTAMP) AS ts", "hour(ts) AS h"])
        assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
        # Built under UTC and lenient casts: the hour is the UTC hour, bad text is NULL.
        assert [r.h for r in out.collect()] == [23, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unset_settings_are_unset_again(spark):
    key = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    before = spark.conf.get(key, None)
    with sql_conf(spark, {key: "true"}):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key, None) == before


def test_run_folders_live_under_the_checkpoint_dir(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/rivulet/job-")
