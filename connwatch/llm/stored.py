"""Intermediate tables in the session's shared folder, and code on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from connwatch import session


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table as Parquet under ``spark.checkpoint.dir`` and read it again.

    This cuts the lineage, survives lost executors, and gives the planner the table's true size, by which it chooses
    between a broadcast and a shuffled join.
    """
    path = session.run_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    session.ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
