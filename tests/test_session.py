"""The shared folder comes from the session; written copies keep their rows."""

from spikewatch.session import materialize, scratch_folder, shared_root


def test_shared_root_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = shared_root(spark)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert shared_root(spark) == root
    assert scratch_folder(spark, "job").startswith(f"{root}/job-")


def test_materialize_keeps_rows(spark):
    df = spark.range(1000).selectExpr("id % 7 AS k", "id").groupBy("k").count()
    copy = materialize(df)
    assert sorted(copy.collect()) == sorted(df.collect())
