"""Spark session settings for the dealership jobs, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "forecourt",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and ANSI casts.

    On a cluster leave ``master`` unset; ``spark-submit`` supplies it.
    """
    b = (SparkSession.builder.appName(app)
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.ansi.enabled", "true")
         .config("spark.ui.enabled", "false"))
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate tables need a "
            "shared folder that every executor can reach"
        )
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's written tables."""
    return f"{checkpoint_root(spark)}/forecourt-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps then neither repeat its work nor have to guess its size.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's own ``checkpoint()`` at the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
