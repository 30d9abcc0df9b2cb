"""Session helpers: building a session for command-line runs and cutting lineage."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "provisio", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the pipeline assumes: UTC, AQE with skew handling."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
        return d
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of a table that several later jobs read.

    With a shared checkpoint folder configured, the rows are written there
    (reliable checkpoint, survives executor loss).  Without one the rows are
    persisted to memory and disk, recomputable from lineage if an executor dies.
    """
    if checkpoint_dir(df.sparkSession):
        # Persist first so writing the checkpoint does not compute the plan a second time.
        df.persist(StorageLevel.MEMORY_AND_DISK)
        out = df.checkpoint(eager=True)
        df.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)
