"""Reading tables, and writing intermediate ones to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import new_work_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused_name(name: str, frame: DataFrame) -> str:
    """``name``, made longer until no column of the frame has it in any case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(frame: DataFrame, label: str) -> DataFrame:
    """The frame's rows, computed once and read back from a new shared folder.

    Later steps start from files that every executor can reach, so a lost executor costs no
    recomputation of what came before.
    """
    path = new_work_folder(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
