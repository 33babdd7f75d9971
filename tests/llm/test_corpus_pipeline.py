"""The stages that turn documents into training sequences."""

import pyarrow as pa

import corpus_pipeline


def _largest_batch(docs):
    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    return docs.coalesce(1).mapInArrow(rows, "n long").agg({"n": "max"}).first()[0]


def test_texts_reach_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(2500).selectExpr("id as doc_id", "concat('text number ', id % 5) as text")
    try:
        spark.conf.set(setting, "10000")
        assert corpus_pipeline.keep_one_of_copies(spark, docs, "").count() <= 5
        assert _largest_batch(docs) <= corpus_pipeline.BATCH_ROWS
        spark.conf.set(setting, "100")  # a smaller limit of the session stays
        corpus_pipeline.limit_batches(spark)
        assert _largest_batch(docs) <= 100
    finally:
        spark.conf.set(setting, before)
