"""Session helpers: where jobs may write, and a session builder for local runs."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, streaming checkpoints and their outputs
    below it.  On a cluster the setting must name shared storage; only a local
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if root.startswith("file:"):
            root = root[len("file:"):]
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="stowage-ckpt-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new folder name for one run of a job, below the checkpoint root; the first write creates it."""
    return os.path.join(checkpoint_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def local_session(app: str = "stowage", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster profile, scaled to one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    This cuts the plan's lineage like ``checkpoint()`` but computes the input
    only once, and the stored copy survives the loss of any executor.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "stages", f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.option("compression", "zstd").parquet(path)
    scope = _SCOPE.get()
    if scope is not None:
        scope.append(path)
    return spark.read.parquet(path)


# The stage folders of the innermost open scope.  Each thread has its own, so jobs that run
# side by side never remove each other's stages.
_SCOPE: ContextVar[list[str] | None] = ContextVar("stage_scope", default=None)


@contextlib.contextmanager
def stage_scope(spark: SparkSession):
    """Remove, on leaving, the stage folders that ``materialize`` wrote inside the block.

    Use it around the final writes of a job: once the outputs are written, the
    stages that fed them are no longer read.
    """
    made: list[str] = []
    outer = _SCOPE.set(made)
    try:
        yield made
    finally:
        _SCOPE.reset(outer)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
