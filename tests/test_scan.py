"""As-of lookups and running totals give the same rows whichever keys are cut into buckets."""

from pyspark.sql import functions as F

from stowage.operators.scan import asof_join, crowded_keys, running


def _rows(spark):
    rows = spark.range(0, 600).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50 + 100).alias("key"), F.col("id").alias("seq"))
    return rows.where("seq % 2 = 0"), rows.where("seq % 5 = 0").withColumn("v", F.col("seq"))


def test_only_ids_with_many_rows_are_crowded(spark):
    ids = _rows(spark)[0].select("key")
    crowded = crowded_keys(ids, bucket_width=50)
    assert [r.key for r in ids.distinct().where(crowded("key")).collect()] == [7]


def test_same_answers_for_any_cut(spark):
    probes, setters = _rows(spark)
    cuts = [None, F.lit(False), F.col("key") == 7]
    looked = [sorted(map(tuple, asof_join(probes, setters, ["key"], ["v"], "l_", bucket_width=16, crowded=c).collect()),
                     key=lambda r: r[1]) for c in cuts]
    assert looked[0] == looked[1] == looked[2]
    known = {(r.key, r.seq) for r in setters.collect()}
    assert looked[0] == [(k, s, max((t for key, t in known if key == k and t < s), default=None)) for k, s, _ in looked[0]]
    totals = [sorted(map(tuple, running(setters, {"sum": ("sum", F.col("v")), "max": ("max", F.col("v"))}, ["key"], "seq",
                                        16, c).collect()), key=lambda r: r[1]) for c in cuts]
    assert totals[0] == totals[1] == totals[2]


def test_lookup_of_uncrowded_keys_shuffles_rows_once(spark):
    probes, setters = _rows(spark)
    plan = asof_join(probes, setters, ["key"], ["v"], "l_", crowded=F.lit(False))
    plan.collect()
    final = plan._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1
