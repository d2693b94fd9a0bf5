"""Decompose the graph into cliques and the edges between them.

A person's *home* is their title with the largest cast. People with the same home form a clique, the
*home group*, so their edges are handled with per-group counts and sums. Only cross-group edges
(*bridges*) are materialised. All members of the largest cast share one home group, so that cast is
never expanded into pairs, even if it holds a third of all rows.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.joins import (
    BLOCK_SIZE,
    ReusableJoinTable,
    broadcast_if_small,
    repartition_salted_pairs,
    find_skewed_keys,
    join_in_blocks,
)
from castgraph.workspace import Stage, stage


class HomeGroups:
    """Home group assignments and the edges between groups.

    ``rows`` maps each ``person_id`` with at least one edge to their ``home``. If ``scope`` lists
    title-level columns, such as ``year``, each person gets one home per scope value. Only
    :meth:`meetings` takes the scope into account.
    """

    def __init__(self, graph: CastGraph, scope: Sequence[str] = ()) -> None:
        self.graph = graph.linked()
        self._key = ["person_id", *scope]
        assignments = self.graph.rows.groupBy(self._key).agg(
            F.max("title_id").alias("home"),
            (F.sum("cast_size") - F.max("cast_size")).alias("met_away"),
        )
        self._people = stage(assignments, met_away=F.sum("met_away"))
        self.rows = self._people.rows.drop("met_away")
        self.count = self._people.count

    def meetings(self, both_away: bool, among: DataFrame | None = None) -> DataFrame:
        """Return pairs who co-appear in a title that is a non-home title for at least one of them.

        With ``both_away``, it must be a non-home title for both. Each row has ``person_id`` and
        ``home``, the ``other`` person and their ``other_home``, and the title's ``year``. Pairs
        appear in one direction only, with ``other_home <= home``. ``among`` restricts the input to
        a subset of the memberships.
        """
        memberships = self.graph.rows if among is None else among
        memberships = memberships.join(
            broadcast_if_small(self.rows, self.count), self._key
        )
        non_home = memberships.where(F.col("title_id") != F.col("home"))
        other_members = (non_home if both_away else memberships).select(
            "title_id",
            "cast_size",
            F.col("person_id").alias("other"),
            F.col("home").alias("other_home"),
        )
        pairs = join_in_blocks(
            non_home, other_members, ["title_id"], "other", "cast_size"
        )
        return pairs.where(
            "other_home < home OR (other_home = home AND other < person_id)"
        )

    def bridges(self) -> DataFrame:
        """Return cross-group edges in both directions, as ``src``, ``dst`` and their homes."""
        forward_edges = self._bridges.rows
        reverse_edges = forward_edges.select("other", "person_id", "other_home", "home")
        return forward_edges.union(reverse_edges).toDF(
            "src", "dst", "src_home", "dst_home"
        )

    def busiest(self) -> DataFrame:
        """Apply :func:`find_skewed_keys` to each person's co-appearance count in non-home titles."""
        coappearance_counts = self._people.rows.select("person_id", "met_away")
        return find_skewed_keys(
            coappearance_counts, self._people.metrics["met_away"] or 0
        )

    def residents(self, group_values: DataFrame) -> DataFrame:
        """Join values keyed by ``home`` to every member of that home group."""
        return ReusableJoinTable(self.rows, "home").join(
            group_values, self.graph.title_count
        )

    def degrees(self) -> DataFrame:
        """Compute each non-isolated person's ``degree``: in-group plus cross-group edges."""
        in_group_degrees = self.rows.groupBy("home").agg(
            (F.count("*") - 1).alias("degree")
        )
        cross_edges = self.bridges().withColumns(
            {"person_id": F.col("src"), "degree": F.lit(1)}
        )
        per_person = union_by_name(
            self.residents(in_group_degrees), cross_edges
        ).groupBy("person_id")
        return per_person.agg(F.sum("degree").alias("degree"))

    def strangers(self, pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        """Filter ``pairs`` to those of two different, non-isolated people who share no title.

        Input that already has ``<src_col>_home`` and ``<dst_col>_home`` is shuffled only once.
        """
        with_homes = pairs
        for person_col in (src_col, dst_col):
            if f"{person_col}_home" not in pairs.columns:
                assignments = self.rows.toDF(person_col, f"{person_col}_home")
                with_homes = with_homes.join(
                    broadcast_if_small(assignments, self.count), person_col
                )
        cross_pairs = with_homes.where(
            F.col(f"{src_col}_home") != F.col(f"{dst_col}_home")
        )
        cross_edges = self.bridges().select(
            F.col("src").alias(src_col), F.col("dst").alias(dst_col)
        )
        return cross_pairs.join(cross_edges, [src_col, dst_col], "anti").select(
            *pairs.columns
        )

    @cached_property
    def _bridges(self) -> Stage:
        # Collect each small cast into an array and explode it into pairs: one shuffle, not three.
        is_small_cast = F.col("cast_size") <= BLOCK_SIZE
        small_cast_pairs = (
            self.graph.rows.where(is_small_cast)
            .join(broadcast_if_small(self.rows, self.count), self._key)
            .groupBy("title_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("home", "person_id"))).alias(
                    "members"
                )
            )
            .select("members", F.inline("members"))
            .select(
                "person_id", "home", F.inline("members").alias("other_home", "other")
            )
        )
        large_cast_pairs = self.meetings(
            both_away=False, among=self.graph.rows.where(~is_small_cast)
        )
        cross_edges = union_by_name(
            small_cast_pairs, large_cast_pairs[small_cast_pairs.columns]
        ).where("other_home < home")
        distinct_edges = repartition_salted_pairs(
            cross_edges, "person_id", "other", self.busiest()
        ).distinct()
        return stage(distinct_edges.select("person_id", "other", "home", "other_home"))
