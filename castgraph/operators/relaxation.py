"""Shortest-path searches by edge relaxation, where a person's value can improve more than once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import symmetrize_pairs, union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.joins import ReusableJoinTable
from castgraph.operators.links import Links
from castgraph.operators.repeats import RepeatPairs
from castgraph.operators.traversal import (
    expand_frontier,
    join_to_linked_people,
    single_seed,
)
from castgraph.workspace import Stage, stage

_MIN_YEAR_SENTINEL = -(2**31)


def relax(
    candidates: DataFrame,
    value_col: str,
    propagate: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Minimise ``value_col`` per ``person_id``, iterating until convergence (Bellman-Ford).

    ``candidates`` holds the initial values. ``propagate`` takes the frontier (the people whose
    value just improved) and its row count, and returns candidate values for the next iteration.
    """
    state = _apply_improvements(candidates, candidates.limit(0), value_col)
    while frontier_size := state.metrics["improved"]:
        previous_state = state
        candidates = propagate(
            state.rows.where("improved").drop("improved"), frontier_size
        )
        state = _apply_improvements(candidates, state.rows, value_col)
        previous_state.discard()
    return state.rows.drop("improved")


def _apply_improvements(candidates: DataFrame, state: DataFrame, column: str) -> Stage:
    previous = state.select("person_id", column, F.col(column).alias("before"))
    merged = (
        union_by_name(candidates, previous)
        .groupBy("person_id")
        .agg(
            F.min(column).alias(column),
            (~F.min(column).eqNullSafe(F.min("before"))).alias("improved"),
        )
    )
    return stage(merged, improved=F.count_if("improved"))


def tie_strength_distances(graph: CastGraph, origin: int) -> DataFrame:
    """Return each linked person's shortest-path ``cost``, weighting links by 1 / shared titles.

    Traversing a title costs 1, so only pairs with multiple shared titles need explicit edges.
    """
    repeats = RepeatPairs(Links(graph))
    edges = ReusableJoinTable(
        symmetrize_pairs(repeats.in_person).withColumnRenamed("dst", "person_id"), "src"
    )

    def propagate(frontier: DataFrame, frontier_size: int) -> DataFrame:
        direct = edges.join(
            frontier.withColumnRenamed("person_id", "src"), frontier_size
        )
        weighted = union_by_name(
            direct, *repeats.through_crowds(frontier, "distance", 1)
        ).select(
            "person_id",
            (F.col("distance") + 1 / F.col("shared_titles")).alias("distance"),
        )
        return union_by_name(expand_frontier(graph, frontier, frontier_size), weighted)

    seed = single_seed(graph.spark, origin).withColumn("distance", F.lit(0.0))
    with graph.pinned(), edges.pinned():
        costs = relax(seed, "distance", propagate)
    return join_to_linked_people(graph, costs.withColumnRenamed("distance", "cost"))


def earliest_reach(graph: CastGraph, origin: int) -> DataFrame:
    """Return the earliest ``year`` each person is reachable via titles of non-decreasing year."""
    dated = graph.dated().linked()

    def propagate(frontier: DataFrame, frontier_size: int) -> DataFrame:
        reachable = dated.titles_of(frontier, frontier_size).where(
            F.col("year") >= F.col("heard")
        )
        casts = dated.casts_of(reachable.select("title_id").distinct())
        return casts.select("person_id", F.col("year").alias("heard"))

    seed = single_seed(graph.spark, origin).withColumn(
        "heard", F.lit(_MIN_YEAR_SENTINEL)
    )
    with dated.pinned():
        arrival_years = relax(seed, "heard", propagate)
    return arrival_years.where(F.col("person_id") != origin).withColumnRenamed(
        "heard", "year"
    )
