"""Intermediate tables kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkwell.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then read the files instead of repeating the work, also after an executor
    is lost, and the planner knows the table's true size when it picks a join. The files
    belong to the checkpoint folder and go when that folder is cleaned.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
