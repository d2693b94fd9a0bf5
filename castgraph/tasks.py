"""Helpers for running this package's Python code on executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from castgraph.sources.filesystem import qualify_path, write_small_file
from castgraph.workspace import persistent_path

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).parent


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package()
    return df.mapInArrow(func, schema)


def iter_rows(batches: Batches) -> Iterator[dict[str, Any]]:
    """Yield each row as a dict. Intended for expensive per-row work, such as processing a file."""
    for batch in batches:
        yield from batch.to_pylist()


def ship_package() -> None:
    """Make this package importable on all executors, including those added later."""
    _add_package_to_context(SparkSession.active().sparkContext)


@cache
def _add_package_to_context(context: SparkContext) -> None:
    if not _PACKAGE.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    spark = SparkSession.active()
    path = persistent_path(spark, _PACKAGE.name) + ".zip"
    write_small_file(spark, path, buffer.getvalue())
    context.addPyFile(qualify_path(spark, path))
