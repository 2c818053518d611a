"""Working folders and scale settings."""

from pricelake.session import scale_settings, stage, work_dir


def test_scale_settings_bounds():
    tb = 1024 ** 4
    big = scale_settings(100 * tb, total_cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "409600"  # 256 MB each, however large the input
    small = scale_settings(10 * 1024 ** 2, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert small["spark.sql.adaptive.enabled"] == "true"


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_stage_round_trip(spark):
    df = spark.range(10).selectExpr("id", "id * 0.5 AS half")
    staged = stage(df, "test")
    assert sorted(staged.collect()) == sorted(df.collect())
    assert "Scan parquet" in staged._jdf.queryExecution().executedPlan().toString()
