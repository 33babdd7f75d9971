"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and works on everything that the
stage before it kept: a learned quality filter, rule-based quality filters, one
document of every group of near copies, and packing.  All but the last return
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.llm import jobs, packing, quality_model, quality_rules, simhash
from stowage.session import new_run_dir
from stowage.sources.tables import table_path


BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Let this session hand at most ``BATCH_ROWS`` documents at a time to Python.

    A batch of whole texts is held several times over, by the executor and by its
    Python worker, and both keep that memory for the stages that follow.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def keep_well_rated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to ``labels``, rates low."""
    limit_batches(spark)
    return quality_model.keep_quality(docs, jobs.quality_model_of(spark, source_dir, docs), jobs.LEAST_QUALITY)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near copies."""
    limit_batches(spark)
    return simhash.drop_near_copies(docs, shingle_words=3, radius=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of the remaining documents, packed into sequences of at most 2048 tokens."""
    limit_batches(spark)
    return jobs.pack_table(docs)


STAGES = [
    ("quality_classifier", keep_well_rated),
    ("quality_rules", keep_rule_abiding),
    ("near_copies", keep_one_of_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Every stage's documents are kept as Parquet in a folder of this run below
    ``spark.checkpoint.dir``, so a later stage never repeats an earlier one.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, source_dir)
