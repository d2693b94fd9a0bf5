"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Iterative jobs write each step there as Parquet and read it back. That cuts the lineage, survives
the loss of any executor, and tells both Spark and the caller how large the step really is.

Every folder made here has a fresh random name, and only those folders are ever removed.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from castgraph.sources.filesystem import resolve_hadoop_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()
_cleanup_before: dict[SparkSession, list[str]] = {}
_transient_folder: ContextVar[str | None] = ContextVar("transient_folder", default=None)


@dataclass(frozen=True)
class Stage:
    """A materialised DataFrame with its exact row count and any metrics observed while writing."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any] = field(default_factory=dict)
    _own_folder: str | None = None

    def discard(self) -> None:
        """Delete the files owned by this stage. It must not be read afterwards."""
        if self._own_folder:
            _delete_dir(self.rows.sparkSession, self._own_folder)


def stage(rows: DataFrame, **metrics: Column) -> Stage:
    """Materialise ``rows`` in the workspace, computing aggregate ``metrics`` in the same pass."""
    spark = rows.sparkSession
    folder = scratch_path(spark, "stage")
    observation = Observation()
    metric_exprs = [column.alias(name) for name, column in metrics.items()]
    observed_df = rows.observe(observation, F.count("*").alias("_count"), *metric_exprs)
    observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)
    metric_values = observation.get
    stored_df = spark.read.schema(rows.schema).parquet(folder)
    return Stage(stored_df, metric_values.pop("_count"), metric_values, folder)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new workspace path, deleted when the application or :func:`transient_stages` ends."""
    parent = _transient_folder.get()
    return (
        f"{parent}/{label}-{uuid.uuid4().hex}"
        if parent
        else persistent_path(spark, label)
    )


def persistent_path(spark: SparkSession, label: str) -> str:
    """Return a new workspace path whose contents are retained until the application ends."""
    return (
        f"{_get_run_dir(spark, get_checkpoint_dir(spark))}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def transient_stages(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged in the block on exit. Results must be stored elsewhere."""
    folder = f"{get_checkpoint_dir(spark)}/castgraph-batch-{uuid.uuid4().hex}"
    token = _transient_folder.set(folder)
    try:
        yield
    finally:
        _transient_folder.reset(token)
        _delete_dir(spark, folder)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it finishes."""
    with _cleanup_lock:
        _cleanup_before.setdefault(spark, []).append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        # The last thread to exit restores the original value saved by the first thread to enter.
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _cleanup_before[spark].pop())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="castgraph-"))
    return context.getCheckpointDir()


@cache
def _get_run_dir(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/castgraph-run-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


def _delete_dir(spark: SparkSession, own_folder: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, own_folder)
    filesystem.delete(hadoop_path, True)
