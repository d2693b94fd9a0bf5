"""Materialise intermediate tables and clean up the temporary files used to compute them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from castgraph.sources.store import write_table
from castgraph.workspace import Stage, scratch_path, stage, transient_stages

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise_and_free_shuffles(df: DataFrame, **metrics: Column) -> Stage:
    """Write a DataFrame to the shared folder, and delete its shuffle files immediately.

    Spark would keep those until the next garbage collection, and they are as large as the corpus.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return stage(df, **metrics)


def materialise_and_free_stages(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`materialise_and_free_shuffles`, but also delete tables staged by ``compute``."""
    path = scratch_path(spark, "result")
    with transient_stages(spark), _shuffle_cleanup_enabled(spark):
        return write_table(compute(), path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
