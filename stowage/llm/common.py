"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.session import checkpoint_root


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of every text in an Arrow column; a null counts as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def words_of(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case, cut at blanks and control white space only."""
    return text.lower().split()


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    ``free_shuffles`` removes the shuffle files of this computation as soon as
    the result is stored, so that they don't take disk beside those of later steps.
    """
    spark = df.sparkSession
    sc, root = spark.sparkContext, checkpoint_root(spark)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    if not free_shuffles:
        return df.checkpoint()
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a new query, since a query takes the setting when it is made
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def spread(df: DataFrame, text: str, megabytes: int) -> int:
    """How many blocks of about ``megabytes`` of text the rows of ``df`` fill."""
    total = df.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(1, -(-total // (megabytes << 20)))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``docs`` with a double ``label``, for at most ``most`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``; nulls are ignored, the larger of
    two labels counts, and a hash of the ids chooses among too many.
    """
    chosen = (labels.where("doc_id is not null and label is not null")
              .groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")


def computed_once(value: Column) -> Column:
    """``value`` behind a generator, so that later filters on it don't compute it again."""
    return F.explode(F.array(value))


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
