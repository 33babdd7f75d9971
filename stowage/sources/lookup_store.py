"""Entity tables stored by key range, so that lookups open only the files that can hold their keys.

    <folder>/<table>/part=<n>   one file with the rows of one range of ids
    <folder>/ranges             table_name, part, min_id, max_id, n_rows of every file

A key is matched with the last range that begins at or below it.  That takes one
pass over keys and ranges sorted together, so neither the keys nor the list of
files has to fit into one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import schema as S
from stowage.operators.lookups import lookup
from stowage.operators.scan import DEFAULT_BUCKET_WIDTH, asof_join, order_bucket, prefix_sum
from stowage.sources.tables import Inventory

RANGES = "table_name string, part bigint, min_id bigint, max_id bigint, n_rows bigint"


def build_store(inv: Inventory, folder: str, max_rows: int) -> DataFrame:
    """Write the entity tables of the clean ``inv`` in files of at most ``max_rows`` rows; returns their ranges."""
    spark, ranges = inv.photo.sparkSession, None
    for table in S.ENTITY_TABLES:
        key = S.TABLES[table].key[0]
        ranked = prefix_sum(inv.table(table).withColumn("_one", F.lit(1)), "_one", "_nth", [key],
                            order_bucket(F.col(key), DEFAULT_BUCKET_WIDTH), inclusive=False)
        path = os.path.join(folder, table)
        (ranked.withColumn("part", F.floor(F.col("_nth") / max_rows)).drop("_one", "_nth")
         .repartition("part").write.partitionBy("part").parquet(path))
        written = spark.read.schema(f"{key} bigint, part bigint").parquet(path).groupBy("part").agg(
            F.min(key).alias("min_id"), F.max(key).alias("max_id"), F.count(F.lit(1)).alias("n_rows"))
        written = written.select(F.lit(table).alias("table_name"), "part", "min_id", "max_id", "n_rows")
        ranges = written if ranges is None else ranges.unionByName(written)
    ranges.write.parquet(os.path.join(folder, "ranges"))
    return stored_ranges(spark, folder)


def stored_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RANGES).parquet(os.path.join(folder, "ranges"))


def locate(lookups: DataFrame, ranges: DataFrame) -> DataFrame:
    """``lookups`` with ``part``, the file that can hold the key; null if none can."""
    starts = ranges.select(F.col("table_name").alias("entity"), "min_id", "max_id", "part")
    found = asof_join(lookups.where("key_id is not null"), starts, ["entity"], ["max_id", "part"], "at_", probe_order="key_id",
                      setter_order="min_id", strict=False)
    part = F.when(F.col("key_id") <= F.col("at_max_id"), F.col("at_part")).alias("part")
    return found.select(*lookups.columns, part).unionByName(
        lookups.where("key_id is null"), allowMissingColumns=True)


def answer_from_store(spark: SparkSession, folder: str, located: DataFrame, entity: str) -> DataFrame:
    """Answer the ``located`` lookups of one entity, reading only the files they need."""
    mine = located.where(F.col("entity") == entity)
    # File numbers only, of which Spark lists no fewer when it reads the whole table.
    parts = sorted(r.part for r in mine.where("part is not null").select("part").distinct().collect())
    schema = S.SCHEMAS[entity]
    paths = [os.path.join(folder, entity, f"part={n}") for n in parts]
    stored = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return lookup(mine, stored, entity)
