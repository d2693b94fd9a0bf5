"""Running queries for the tests, several at a time: on tiny tables a query mostly waits."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from castgraph import workspace

Query = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Outcome:
    """A query's result, and the folder of the tables that it read."""

    table: pa.Table
    data_dir: str

    @property
    def rows(self) -> list[tuple]:
        return [tuple(row.values()) for row in self.table.to_pylist()]

    def by_key(self) -> dict:
        """The other columns by the first, which must be unique. A single column is unwrapped."""
        found = {
            key: rest[0] if len(rest) == 1 else tuple(rest) for key, *rest in self.rows
        }
        assert len(found) == self.table.num_rows
        return found


def parametrize_query(query: Query, *tables: str) -> pytest.MarkDecorator:
    """Give the test an ``outcome`` for each named set of tables."""
    cases = [pytest.param((query, name), id=name) for name in tables]
    return pytest.mark.parametrize("outcome", cases, indirect=True)


@contextmanager
def staged_counts() -> Iterator[list[int]]:
    """The row counts of the intermediate tables that this thread, or a stream, writes meanwhile."""
    counts, stage_type = [], workspace.Stage

    def noting(rows: DataFrame, count: int, *rest: object) -> workspace.Stage:
        if not threading.current_thread().name.startswith(ThreadPoolExecutor.__name__):
            counts.append(count)
        return stage_type(rows, count, *rest)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "Stage", noting)
        yield counts


class Runner:
    """Runs each query once per set of tables."""

    def __init__(self, settings: dict[str, tuple[SparkSession, str]]) -> None:
        self._settings = settings
        self._pool = ThreadPoolExecutor(max_workers=5)
        self._started: dict[tuple[Query, str], Future[Outcome]] = {}

    def __enter__(self) -> "Runner":
        return self

    def __exit__(self, *_: object) -> None:
        self._pool.shutdown(cancel_futures=True)

    def submit(self, query: Query, tables: str) -> Future[Outcome]:
        if (query, tables) not in self._started:
            self._started[query, tables] = self._pool.submit(self._run, query, tables)
        return self._started[query, tables]

    def _run(self, query: Query, tables: str) -> Outcome:
        spark, data_dir = self._settings[tables]
        return Outcome(query(spark, data_dir).toArrow(), data_dir)
