"""Versioned result storage that makes failed or repeated runs safe.

Each write goes to a new folder ``<number>-<kind>-<random>`` under the result's path. A ``full``
version replaces all earlier versions. A ``delta`` appends rows or upserts them by key, and
``since<n>`` is a compacted delta that replaces versions ``n`` onwards. Once a version is complete,
the pointer file ``CURRENT`` lists the live folders, both for this library and for external tools.

Superseded and partially written folders are ignored but never deleted: retention is up to the
owner. Each path supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.operators.joins import (
    ReusableJoinTable,
    broadcast_if_small,
    repartition_salted_pairs,
)
from castgraph.sources.filesystem import (
    list_completed_folders,
    mark_complete,
    read_small_file,
    write_small_file,
)
from castgraph.workspace import Stage

POINTER_FILE = "CURRENT"

_FULL, _DELTA, _SINCE = "full", "delta", "since"
_FOLDER_NAME_PATTERN = re.compile(rf"(\d+)-({_FULL}|{_DELTA}|{_SINCE}(\d+))-[0-9a-f]+")
# Up to this many keys are pushed down as a scan filter, so Parquet can skip non-matching pages.
_MAX_PUSHDOWN_KEYS = 256


class _Version(NamedTuple):
    """A folder covering versions ``first`` through ``number``."""

    first: int
    number: int
    name: str


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the folder written by the latest run that replaced ``path``."""
    folder, *other_folders = _list_live_folders(spark, path)
    if other_folders:
        raise ValueError(
            f"{path} is spread over several batches; read it with read_stored."
        )
    return folder


def read_stored(spark: SparkSession, path: str, table: str = "") -> DataFrame:
    """Read the current rows of a batch job's result or a streaming table under ``path``.

    ``table`` selects one of several tables that were stored together.
    """
    folders = _list_live_folders(spark, path)
    df = spark.read.parquet(*(f"{folder}/{table}" for folder in folders))
    if len(folders) > 1:
        df = _get_latest_rows(df, df.schema["_batch"].metadata["key"].split())
    return df.drop("_batch")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new output folder that replaces the contents of ``path`` if the block succeeds."""
    versions = _list_live_versions(spark, path)
    folder_name = _new_folder_name(0, versions[-1].number + 1 if versions else 0)
    yield f"{path}/{folder_name}"
    _publish(spark, path, [folder_name])


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a folder that does not exist yet, and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table with ``df`` and read it back. ``df`` may be derived from that table."""
    with replacing(df.sparkSession, path) as folder:
        return write_table(df, folder)


def replace_text(
    lines: DataFrame, path: str, line_end: str = "\n", partition_by: Sequence[str] = ()
) -> str:
    """Store one string column as UTF-8 text files, and return the folder that holds them."""
    with replacing(lines.sparkSession, path) as folder:
        lines.write.partitionBy(*partition_by).text(folder, lineSep=line_end)
    return folder


class BatchTable:
    """A table written in numbered batches. Writes are idempotent per batch.

    With a ``key``, a batch is an upsert: only the changed rows are written, and readers take the
    latest row per key. Without one, a batch is an append. Compaction is tiered: every
    ``compact_every`` batches are merged into one version, as are every ``compact_every`` of those,
    and so on. Live version count and write amplification are thus logarithmic in the batch count.
    Files are sorted by the first column, which :meth:`look_up` uses as its lookup key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        compact_every: int = 8,
    ) -> None:
        if compact_every < 2:
            raise ValueError("It takes at least two batches to merge any.")
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, _batch BIGINT"
        self._sort_column = schema.split()[0]
        self._key = list(key)
        self._compact_every = compact_every

    def last_batch(self) -> int:
        """Return the last committed batch number, or -1 if there is none."""
        versions = _list_live_versions(self._spark, self._path)
        return versions[-1].number if versions else -1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the snapshot preceding batch ``before``.

        ``matching`` holds column values to filter on, usually keys. It is applied first as a semi
        join, so only matching rows are shuffled to find their latest version.
        """
        versions = _list_live_versions(self._spark, self._path, before)
        df = self._scan(versions)
        if matching is not None:
            df = df.join(matching, matching.columns, "semi").select(*df.columns)
        return (_get_latest_rows(df, self._key) if len(versions) > 1 else df).drop(
            "_batch"
        )

    def read_pairs(self) -> DataFrame:
        """Like :meth:`read` for a two-column key, but shuffles less if the first column repeats."""
        versions = _list_live_versions(self._spark, self._path)
        df = self._scan(versions)
        if len(versions) > 1:
            hot_keys = ReusableJoinTable(df, self._key[0]).hot_keys.rows
            df = _get_latest_rows(
                repartition_salted_pairs(df, *self._key, hot_keys),
                [*self._key, "_salt"],
            )
        return df.drop("_batch", "_salt")

    def history(self, before: int) -> DataFrame:
        """Read the rows preceding a batch without a shuffle. May include superseded rows."""
        return self._scan(_list_live_versions(self._spark, self._path, before)).drop(
            "_batch"
        )

    def look_up(self, lookup_keys: Stage, before: int | None = None) -> DataFrame:
        """Read rows whose first column matches ``lookup_keys``, pushing down small key sets."""
        keys_df = lookup_keys.rows.select(self._sort_column)
        if lookup_keys.count > _MAX_PUSHDOWN_KEYS:
            return self.read(
                before, matching=broadcast_if_small(keys_df, lookup_keys.count)
            )
        key_values = [value for (value,) in keys_df.collect()]
        return self.read(before).where(F.col(self._sort_column).isin(key_values))

    def write(self, df: DataFrame, batch: int) -> None:
        """Append or upsert a batch, unless an earlier attempt already committed it."""
        versions = _list_live_versions(self._spark, self._path)
        last_batch = versions[-1].number if versions else -1
        if batch < last_batch:
            raise ValueError(
                f"{self._path} is past batch {batch}; was its checkpoint lost?"
            )
        if batch == last_batch:
            return
        compaction_span = 1
        while (batch + 1) % (compaction_span * self._compact_every) == 0:
            compaction_span *= self._compact_every
        retained = [
            version for version in versions if version.number <= batch - compaction_span
        ]
        batch_col = (
            F.lit(batch)
            .cast("bigint")
            .alias("_batch", metadata={"key": " ".join(self._key)})
        )
        df = df.select("*", batch_col)
        if to_compact := versions[len(retained) :]:
            df = _get_latest_rows(df.unionByName(self._scan(to_compact)), self._key)
        folder_name = _new_folder_name(
            retained[-1].number + 1 if retained else 0, batch
        )
        sorted_df = (
            df.drop("_batch")
            .select("*", batch_col)
            .sortWithinPartitions(self._sort_column)
        )
        sorted_df.write.parquet(f"{self._path}/{folder_name}", compression="zstd")
        _publish(
            self._spark,
            self._path,
            [*(version.name for version in retained), folder_name],
        )

    def _scan(self, versions: list[_Version]) -> DataFrame:
        folders = [f"{self._path}/{version.name}" for version in versions]
        return self._spark.read.schema(self._schema).parquet(*folders)


def _get_latest_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    if not key:
        return df
    values = F.struct(*(name for name in df.columns if name not in key))
    latest = df.groupBy(*key).agg(F.max_by(values, "_batch").alias("_latest"))
    return latest.select(*key, "_latest.*").select(*df.columns)


def _publish(spark: SparkSession, path: str, folder_names: list[str]) -> None:
    """Commit the list of live folders. A trailing blank line marks the pointer file as complete."""
    mark_complete(spark, f"{path}/{folder_names[-1]}")
    write_small_file(
        spark, f"{path}/{POINTER_FILE}", "\n".join([*folder_names, "\n"]).encode()
    )


def _list_live_folders(spark: SparkSession, path: str) -> list[str]:
    if versions := _list_live_versions(spark, path):
        return [f"{path}/{version.name}" for version in versions]
    raise FileNotFoundError(f"Nothing has been stored under {path}")


def _list_live_versions(
    spark: SparkSession, path: str, before: int | None = None
) -> list[_Version]:
    """Return the live versions, oldest first.

    Lists the directory only for an earlier snapshot, or if the pointer is missing or truncated.
    """
    try:
        pointer = read_small_file(spark, f"{path}/{POINTER_FILE}").decode()
    except Py4JJavaError:
        pointer = ""
    if pointer.endswith("\n\n"):
        versions = _replay_versions(pointer.split())
        if before is None or versions[-1].number < before:
            return versions
    return _replay_versions(list_completed_folders(spark, path), before)


def _replay_versions(
    folder_names: list[str], before: int | None = None
) -> list[_Version]:
    versions: list[_Version] = []
    for match in filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, folder_names)):
        number = int(match[1])
        if before is None or number < before:
            first = 0 if match[2] == _FULL else int(match[3] or number)
            versions = [
                *(v for v in versions if v.number < first),
                _Version(first, number, match[0]),
            ]
    return versions


def _new_folder_name(first: int, number: int) -> str:
    kind = _FULL if first == 0 else _DELTA if first == number else f"{_SINCE}{first}"
    return f"{number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
