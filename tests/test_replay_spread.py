"""Replay leaves the rows of the snapshot spread over tasks."""

from pyspark.sql import functions as F

from stowage.operators.replay import INIT_VERSION, _effective


def test_snapshot_rows_stay_spread(spark):
    stored = spark.range(0, 800, 1, 8).select(
        F.col("id").alias("key"), F.lit(INIT_VERSION).cast("bigint").alias("seq"), F.lit("add").alias("op"))
    calls = spark.createDataFrame([(900, 1, "pair"), (901, 2, "pair"), (3, 3, "del")], "key bigint, seq bigint, op string")
    pair_ok = spark.createDataFrame([(1, True), (2, False)], "seq bigint, pair_ok boolean")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = _effective(stored.unionByName(calls), pair_ok).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.key, r.seq) for r in rows if r.seq > 0) == [(3, 3), (900, 1)]
    tasks = [r.task for r in rows if r.seq == INIT_VERSION]
    assert len(tasks) == 800
    assert max(map(tasks.count, set(tasks))) <= 200
