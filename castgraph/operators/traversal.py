"""Breadth-first search (BFS) for each person's shortest distance from the nearest seed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.defaults import MAX_HOPS, ORIGIN_NAME
from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import CastGraph, Memberships
from castgraph.operators.identity import find_origin
from castgraph.workspace import Stage, stage


def single_seed(spark: SparkSession, person_id: int) -> DataFrame:
    """Create a seed DataFrame containing one person."""
    return spark.range(1, numPartitions=1).select(
        (F.col("id") + person_id).alias("person_id")
    )


def init_frontier(seeds: DataFrame) -> DataFrame:
    """Create the initial BFS frontier, with every seed at distance 0."""
    return seeds.withColumn("distance", F.lit(0))


def expand_frontier(
    graph: Memberships, frontier: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Return candidate distances for the casts of the frontier's titles, one row per membership.

    Each title is expanded once, from its nearest member, so the work is linear in the cast size.
    Any other frontier column is propagated as a label, keeping the minimum per title.
    """
    value_cols = [name for name in frontier.columns if name != "person_id"]
    by_title = graph.titles_of(frontier, at_most).groupBy("title_id")
    titles = by_title.agg(*(F.min(name).alias(name) for name in value_cols))
    candidates = graph.casts_of(titles).select("person_id", *value_cols)
    return candidates.withColumn("distance", F.col("distance") + 1)


def merge_min_distances(*dfs: DataFrame) -> DataFrame:
    """Return each person's minimum distance and minimum label in ``dfs``. Null means unreached."""
    combined = union_by_name(*dfs)
    value_cols = [name for name in combined.columns if name != "person_id"]
    return combined.groupBy("person_id").agg(
        *(F.min(name).alias(name) for name in value_cols)
    )


def extend_search(
    graph: Memberships,
    levels: list[Stage],
    max_hops: int | None,
    keep: Callable[[DataFrame], Stage] = stage,
) -> DataFrame:
    """Continue a search whose ``levels[d]`` holds the people at distance ``d``.

    ``keep`` materializes each new level. The search stops at ``max_hops``, if given, or when the
    frontier is empty. Returns the union of all levels.
    """
    levels = list(levels)
    with graph.pinned():
        while levels[-1].count and (max_hops is None or len(levels) <= max_hops):
            candidates = expand_frontier(graph, levels[-1].rows, levels[-1].count)
            # The graph is undirected, so only the last two levels can be revisited.
            merged = merge_min_distances(
                candidates, *(level.rows for level in levels[-2:])
            )
            levels.append(keep(merged.where(F.col("distance") == len(levels))))
    return union_by_name(*(level.rows for level in levels))


def shortest_hops(
    graph: Memberships, seeds: DataFrame, max_hops: int | None = MAX_HOPS
) -> DataFrame:
    """Return the ``distance`` of everyone within ``max_hops`` of a seed (``None`` for no limit).

    Seeds must be distinct. They have distance 0 even if they have no links.
    """
    return extend_search(graph, [stage(init_frontier(seeds))], max_hops)


def hops_from(
    graph: Memberships, origin: int, max_hops: int | None = MAX_HOPS
) -> DataFrame:
    """Compute :func:`shortest_hops` from a single origin."""
    start = Stage(init_frontier(single_seed(graph.spark, origin)), count=1)
    return extend_search(graph, [start], max_hops)


def join_to_linked_people(graph: CastGraph, reached: DataFrame) -> DataFrame:
    """Return one row per linked person, with nulls for those the search did not reach."""
    return graph.linked().people().join(reached, "person_id", "left")


def init_distances(graph: CastGraph, seeds: DataFrame) -> DataFrame:
    """Initialize the distance of every linked person: 0 for seeds, otherwise null."""
    return join_to_linked_people(graph, init_frontier(seeds))


def label_distances(distances: DataFrame, people: DataFrame) -> DataFrame:
    """Add name and cohort, dropping ids that are missing from ``people``."""
    labelled = people.join(distances, "person_id")
    return labelled.select("person_id", "person_name", "cohort", "distance")


def labelled_distances(
    graph: CastGraph,
    people: DataFrame,
    origin_name: str = ORIGIN_NAME,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return name, cohort and distance from the named origin for every known, linked person."""
    reached = hops_from(graph, find_origin(people, origin_name), max_hops)
    return label_distances(join_to_linked_people(graph, reached), people)


def distances_from_smallest_member(
    graph: CastGraph, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compute distances from the smallest linked id, for datasets with no natural origin."""
    seed = graph.linked().rows.agg(F.min("person_id").alias("person_id")).dropna()
    return join_to_linked_people(graph, shortest_hops(graph, seed, max_hops))


def nearest_anchor(
    graph: CastGraph, anchors: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Find each linked person's nearest anchor in one search, breaking ties by smaller id."""
    seeds = anchors.select(
        "person_id", F.col("person_id").alias("anchor_id")
    ).distinct()
    return join_to_linked_people(graph, shortest_hops(graph, seeds, max_hops))


def reach_status(graph: CastGraph, people: DataFrame, origin: int) -> DataFrame:
    """Return each person's unbounded distance and why a six-hop report includes or omits them."""
    largest_casts = graph.rows.groupBy("person_id").agg(
        F.max("cast_size").alias("largest_cast")
    )
    distance = F.col("distance")
    largest_cast = F.col("largest_cast")
    status = (
        F.when(distance == 0, "origin")
        .when(distance <= MAX_HOPS, "within_six")
        .when(distance.isNotNull(), "beyond_six")
        .when(largest_cast > 1, "disconnected")
        .when(largest_cast == 1, "no_collaborator")
        .otherwise("no_credit")
    )
    return (
        people.join(hops_from(graph, origin, max_hops=None), "person_id", "left")
        .join(largest_casts, "person_id", "left")
        .select("person_id", "distance", status.alias("status"))
    )
