"""Breadth-first search that checkpoints each completed hop so an interrupted run can resume."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.defaults import MAX_HOPS, ORIGIN_NAME
from castgraph.operators.graph import CastGraph, build_graph
from castgraph.operators.identity import find_origin
from castgraph.operators.traversal import (
    init_frontier,
    extend_search,
    join_to_linked_people,
    label_distances,
    single_seed,
)
from castgraph.sources.store import (
    BatchTable,
    read_stored,
    replace_table,
    replacing,
    write_table,
)
from castgraph.workspace import Stage


class ResumableSearch:
    """A breadth-first search checkpointed under ``path``. Use a new path for different input data.

    The first run snapshots the graph, so later runs are unaffected by changes to the input.
    Each hop appends its frontier to the ``levels`` table. A partially written hop is ignored and
    recomputed.
    """

    def __init__(
        self,
        appearances: DataFrame,
        people: DataFrame,
        path: str,
        origin_name: str = ORIGIN_NAME,
    ) -> None:
        self._spark = people.sparkSession
        self._appearances = appearances
        self._people = people
        self._path = path
        self._origin_name = origin_name
        self._levels = BatchTable(
            self._spark, f"{path}/levels", "person_id BIGINT, distance INT"
        )

    def completed_hops(self) -> int:
        """Return the last hop that was fully checkpointed."""
        return self._levels.last_batch()

    def advance(self, max_hops: int) -> DataFrame:
        """Run any remaining hops up to ``max_hops`` and return all people within that distance."""
        graph = self._graph
        completed_levels = [
            self._level(hop) for hop in range(min(self.completed_hops(), max_hops) + 1)
        ]
        return extend_search(graph, completed_levels, max_hops, keep=self._store_level)

    def finish(self, max_hops: int = MAX_HOPS) -> DataFrame:
        """Complete the search and write the ``distances`` table for all known, linked people."""
        distances = join_to_linked_people(self._graph, self.advance(max_hops))
        return replace_table(
            label_distances(distances, self._people), f"{self._path}/distances"
        )

    @cached_property
    def _graph(self) -> CastGraph:
        origin_id = find_origin(self._people, self._origin_name)
        return (
            self._begin(origin_id)
            if self.completed_hops() < 0
            else self._resume(origin_id)
        )

    def _begin(self, origin_id: int) -> CastGraph:
        graph = build_graph(self._appearances)
        with replacing(self._spark, f"{self._path}/graph") as folder:
            write_table(graph.rows, f"{folder}/memberships")
            write_table(graph.titles, f"{folder}/titles")
        self._levels.write(init_frontier(single_seed(self._spark, origin_id)), batch=0)
        return graph

    def _resume(self, origin_id: int) -> CastGraph:
        if self._levels.read(before=1).first().person_id != origin_id:
            raise ValueError(
                f"The search under {self._path} started from someone else."
            )
        memberships = read_stored(self._spark, f"{self._path}/graph", "memberships")
        titles = read_stored(self._spark, f"{self._path}/graph", "titles")
        return CastGraph(memberships, memberships.count(), titles, titles.count())

    def _store_level(self, frontier: DataFrame) -> Stage:
        hop = self.completed_hops() + 1
        self._levels.write(frontier, hop)
        return self._level(hop)

    def _level(self, hop: int) -> Stage:
        frontier = self._levels.read(before=hop + 1).where(F.col("distance") == hop)
        return Stage(frontier, frontier.count())
