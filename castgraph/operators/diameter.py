"""Bound the diameter of a connected component using a few breadth-first searches (BFS).

A person's *eccentricity* is their maximum distance to anyone in the component. A BFS from s gives
the eccentricity of v a lower bound (``floor``) of max(d, ecc(s) - d) and an upper bound
(``ceiling``) of ecc(s) + d, where d is the distance from s to v (Takes and Kosters, 2011).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.lanes import assign_lanes, search_lanes, unpack_lanes
from castgraph.operators.traversal import hops_from
from castgraph.workspace import Stage, stage

# BFS sources per iteration, which together fill one batch of lanes. Peripheral sources raise the
# diameter's lower bound, and central sources tighten the eccentricity upper bounds.
_REMOTE_PROBES = 56
_CENTRAL_PROBES = 8


def diameter_bounds(graph: CastGraph, origin: int, slack: int = 2) -> DataFrame:
    """Return a row with the origin's component size and diameter bounds at most ``slack`` apart."""
    linked_graph = graph.linked()
    with linked_graph.pinned():
        reached = hops_from(linked_graph, origin, max_hops=None)
        summary = reached.agg(
            F.count("*").alias("people"), F.max("distance").alias("origin_eccentricity")
        )
        bounds = _eccentricity_bounds(
            reached.withColumn("lanes", F.lit(1).cast("bigint"))
        )
        lower = bounds.metrics["highest_floor"]
        upper = 2 * lower
        while upper - lower > slack:
            sources = _select_probes(bounds.rows, lower).select("person_id").distinct()
            reached = search_lanes(
                linked_graph, assign_lanes(sources, ["person_id"]).rows, max_hops=None
            )
            bounds = _eccentricity_bounds(reached, bounds.rows)
            lower = bounds.metrics["highest_floor"]
            upper = min(upper, _upper_bound(reached, bounds.rows, lower))
    return summary.withColumns(
        {"lower_bound": F.lit(lower), "upper_bound": F.lit(upper)}
    )


def _eccentricity_bounds(reached: DataFrame, *previous_bounds: DataFrame) -> Stage:
    """Compute each person's ``floor`` and ``ceiling`` from one BFS batch and any previous bounds.

    Sources of equal eccentricity imply the same bounds, so the ``lanes`` bitmask is tested against
    one mask per eccentricity instead of being exploded into a row per search.
    """
    masks = _largest_per_lane(reached, "distance").groupBy("distance")
    masks = masks.agg(F.expr("bit_or(shiftleft(1L, lane))")).collect()
    eccentricities = F.array(
        *(
            F.when(F.col("lanes").bitwiseAND(mask) != 0, eccentricity)
            for eccentricity, mask in masks
        )
    )
    distance = F.col("distance")
    batch_bounds = reached.select(
        "person_id",
        F.greatest(distance, F.array_max(eccentricities) - distance).alias("floor"),
        (F.array_min(eccentricities) + distance).alias("ceiling"),
    )
    per_person = union_by_name(batch_bounds, *previous_bounds).groupBy("person_id")
    tightest = per_person.agg(
        F.max("floor").alias("floor"), F.min("ceiling").alias("ceiling")
    )
    return stage(tightest, highest_floor=F.max("floor"))


def _upper_bound(reached: DataFrame, bounds: DataFrame, lower: int) -> int:
    """Return an upper bound on the diameter.

    Two people more than ``lower`` apart must both have a ``ceiling`` above ``lower``, and their
    distance is at most the length of a path through any BFS source.
    """
    candidates = reached.join(bounds.where(F.col("ceiling") > lower), "person_id")
    per_source = _largest_per_lane(candidates, "distance", "ceiling")
    bound = F.least(F.col("distance") * 2, "ceiling")
    return max(lower, per_source.agg(F.min(bound)).first()[0] or 0)


def _largest_per_lane(reached: DataFrame, *columns: str) -> DataFrame:
    masks = reached.groupBy(*columns).agg(F.bit_or("lanes").alias("lanes"))
    return (
        unpack_lanes(masks)
        .groupBy("lane")
        .agg(*(F.max(name).alias(name) for name in columns))
    )


def _select_probes(bounds: DataFrame, lower: int) -> DataFrame:
    peripheral = bounds.where(F.col("ceiling") > lower).orderBy(
        F.desc("ceiling"), "person_id"
    )
    central = bounds.where("floor < ceiling").orderBy("floor", "ceiling", "person_id")
    return union_by_name(
        peripheral.limit(_REMOTE_PROBES), central.limit(_CENTRAL_PROBES)
    )
