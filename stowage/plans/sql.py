"""Run a caller's SQL over the inventory tables, with bound parameters.

Parameters are bound by Spark (``spark.sql(text, args=...)``), never pasted
into the text, so values cannot change the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.session import checkpoint_root, materialize
from stowage.sources.tables import Inventory


def register_inventory(inv: Inventory, prefix: str = "") -> None:
    for name, df in inv.items():
        df.createOrReplaceTempView(prefix + name)


def run_sql(spark: SparkSession, text: str, params: dict | None = None) -> tuple[DataFrame, int]:
    """Rows of the statement, and how many there are.

    The statement runs once: its rows are stored and counted there.  Its columns need different names.
    """
    checkpoint_root(spark)
    rows = materialize(spark.sql(text, args=params or {}), "sql")
    return rows, rows.count()
