"""Intermediate tables of multi-step jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from forcelab.session import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes a query's shuffle files as soon as the query ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    Later steps then start from files that outlive any executor, and from the
    same rows in the same partitions, however often they are read.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    with shuffles_removed(spark):
        frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
