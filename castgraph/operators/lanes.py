"""Bit-parallel multi-source breadth-first search (BFS) in a single graph traversal.

Each search is assigned a *lane*: one bit of a 64-bit mask. A ``batch`` holds 64 lanes, and each
row's bitmask records which searches in its batch reached a person. Overlapping searches, the norm
in small-world graphs, share rows (Then et al., "The More the Merrier", 2014).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import number_rows, union_by_name
from castgraph.operators.graph import Memberships
from castgraph.operators.joins import broadcast_if_small
from castgraph.workspace import Stage, stage

LANES_PER_BATCH = 64


def assign_lanes(searches: DataFrame, order_by: Sequence[str]) -> Stage:
    """Assign each row a unique ``(batch, lane)`` pair."""
    numbered = number_rows(searches, order_by, "_number", start=0)
    lane_cols = {
        "batch": F.expr(f"_number div {LANES_PER_BATCH}"),
        "lane": (F.col("_number") % LANES_PER_BATCH).cast("int"),
    }
    return stage(numbered.withColumns(lane_cols).drop("_number"))


def in_lane() -> Column:
    """Return a predicate that is true when bit ``lane`` is set in the ``lanes`` bitmask."""
    return F.bit_get("lanes", "lane") == 1


def search_lanes(
    graph: Memberships,
    seeds: DataFrame,
    max_hops: int | None,
    open_lanes: Column | None = None,
) -> DataFrame:
    """Run a BFS from each ``person_id`` in ``seeds``, using its ``batch`` and ``lane``.

    Returns ``batch``, ``person_id``, ``distance`` and a ``lanes`` bitmask of the searches that
    first reach the person at that distance. ``open_lanes`` is an optional bitmask expression on a
    membership's title that restricts which searches may traverse it.
    """
    lane_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("lane"))
    initial_frontier = seeds.groupBy("batch", "person_id").agg(
        F.bit_or(lane_mask).alias("lanes")
    )
    frontiers = [stage(initial_frontier, last_batch=F.max("batch"))]
    allowed_lanes = (
        F.col("lanes") if open_lanes is None else F.col("lanes").bitwiseAND(open_lanes)
    )
    unvisited_lanes = F.bit_or("lanes").bitwiseAND(
        F.bitwise_not(F.coalesce(F.bit_or("seen"), F.lit(0)))
    )

    with graph.pinned():
        while frontiers[-1].count and (max_hops is None or len(frontiers) <= max_hops):
            memberships = graph.titles_of(frontiers[-1].rows, frontiers[-1].count)
            titles = memberships.groupBy("batch", "title_id").agg(
                F.bit_or(allowed_lanes).alias("lanes")
            )
            candidates = graph.casts_of(
                titles, per_title=frontiers[0].metrics["last_batch"] + 1
            )
            recently_visited = (
                frontier.rows.withColumnRenamed("lanes", "seen")
                for frontier in frontiers[-2:]
            )
            merged = (
                union_by_name(candidates, *recently_visited)
                .groupBy("batch", "person_id")
                .agg(unvisited_lanes.alias("lanes"))
            )
            frontiers.append(stage(merged.where("lanes != 0")))
    return union_by_name(
        *(
            frontier.rows.withColumn("distance", F.lit(hop))
            for hop, frontier in enumerate(frontiers)
        )
    )


def unpack_lanes(reached: DataFrame, max_searches: int = LANES_PER_BATCH) -> DataFrame:
    """Explode the ``lanes`` bitmask into one row per set ``lane``, for up to ``max_searches``."""
    all_lanes = F.lit(list(range(min(max(max_searches, 1), LANES_PER_BATCH))))
    return (
        reached.withColumn("lane", F.explode(all_lanes)).where(in_lane()).drop("lanes")
    )


def distances_from_each(
    graph: Memberships, sources: DataFrame, max_hops: int | None
) -> DataFrame:
    """Compute the ``distance`` from each source (``source_id``) to each reachable ``person_id``."""
    lanes = assign_lanes(sources.select("person_id").distinct(), ["person_id"])
    reached = unpack_lanes(search_lanes(graph, lanes.rows, max_hops), lanes.count)
    source_lookup = broadcast_if_small(
        lanes.rows.withColumnRenamed("person_id", "source_id"), lanes.count
    )
    return reached.join(source_lookup, ["batch", "lane"]).select(
        "source_id", "person_id", "distance"
    )
