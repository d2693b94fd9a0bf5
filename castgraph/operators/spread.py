"""Reachability per hop, and its sensitivity to the origin, the year window and hub removal."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castgraph.defaults import MAX_HOPS
from castgraph.operators.frames import (
    count_in_grid,
    build_grid,
    number_rows,
    zero_fill_grid,
)
from castgraph.operators.graph import CastGraph, Memberships
from castgraph.operators.lanes import (
    LANES_PER_BATCH,
    distances_from_each,
    search_lanes,
    unpack_lanes,
)
from castgraph.operators.links import Links
from castgraph.operators.traversal import hops_from
from castgraph.workspace import stage


def frontier_growth(
    graph: CastGraph, origin: int, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return per-hop frontier size, outgoing links, and linked people reached and unreached."""
    unreached_hop = max_hops + 1
    people = (
        Links(graph)
        .degrees()
        .join(hops_from(graph, origin, max_hops), "person_id", "left")
    )
    per_hop = people.groupBy(
        F.coalesce("distance", F.lit(unreached_hop)).alias("hop")
    ).agg(F.count("*").alias("people"), F.sum("degree").alias("links"))
    hops = zero_fill_grid(per_hop, hop=range(unreached_hop + 1))
    hop_window = Window.orderBy("hop")
    reached = F.sum("people").over(hop_window)
    return hops.select(
        "hop",
        F.lag("people").over(hop_window).alias("frontier"),
        F.lag("links").over(hop_window).alias("offers"),
        F.col("people").alias("newly_reached"),
        reached.alias("reached"),
        (F.sum("people").over(Window.partitionBy()) - reached).alias("unreached"),
    ).where(F.col("hop").between(1, max_hops))


def distances_by_year_window(
    graph: CastGraph,
    origin: int,
    last_years: Sequence[int],
    span: int,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Compute the distance histogram for each window of ``span`` years in a single search.

    Each window has its own lane, which traverses only the titles whose year is in that window.
    """
    if not 0 < len(last_years) < LANES_PER_BATCH:
        raise ValueError(f"Give between 1 and {LANES_PER_BATCH - 1} windows.")
    lane_mask = sum(
        F.when(F.col("year").between(last - span + 1, last), 1 << lane)
        .otherwise(0)
        .cast("bigint")
        for lane, last in enumerate(last_years)
    )
    seeds = _seed_origin_lanes(graph, origin, len(last_years))
    subgraph = graph.where(
        F.col("year").between(min(last_years) - span + 1, max(last_years))
    )
    reached = search_lanes(subgraph, seeds, max_hops, lane_mask)
    last_year = F.get(F.lit(list(last_years)), "lane")
    window_distances = unpack_lanes(reached, len(last_years)).withColumn(
        "last_year", last_year
    )
    return count_in_grid(
        window_distances, last_year=last_years, distance=range(1, max_hops + 1)
    )


def distances_without_hubs(
    graph: CastGraph, origin: int, hub_percent: int = 1, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Count people by distance before and after removing the top ``hub_percent`` percent by degree.

    Unreached people get distance ``max_hops + 1``. Both searches run together in two lanes.
    """
    degrees = stage(Links(graph).degrees().where(F.col("person_id") != origin))
    ranked = number_rows(degrees.rows, [F.desc("degree"), "person_id"], "position")
    is_hub = F.col("position") <= math.ceil(degrees.count * hub_percent / 100)
    people = stage(ranked.select("person_id", is_hub.alias("is_hub"))).rows

    flagged = stage(
        graph.linked().rows.join(people.where("is_hub"), "person_id", "left")
    )
    with_hubs, without_hubs = 0b01, 0b10
    lane_mask = F.when(F.col("is_hub"), with_hubs).otherwise(with_hubs | without_hubs)
    memberships = Memberships(flagged.rows, flagged.count, graph.title_count)
    reached = search_lanes(
        memberships, _seed_origin_lanes(graph, origin, 2), max_hops, lane_mask
    )
    distances = reached.groupBy("person_id").agg(
        *(
            F.min(
                F.when(F.col("lanes").bitwiseAND(lane) != 0, F.col("distance"))
            ).alias(name)
            for name, lane in (
                ("old_distance", with_hubs),
                ("new_distance", without_hubs),
            )
        )
    )
    return (
        people.where("NOT is_hub")
        .join(distances, "person_id", "left")
        .fillna(max_hops + 1)
        .groupBy("old_distance", "new_distance")
        .agg(F.count("*").alias("people"))
    )


def anchor_closeness(
    graph: CastGraph, anchors: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compute each anchor's distance histogram, mean distance and harmonic closeness."""
    distance = F.nullif("distance", F.lit(0))
    buckets = (F.count_if(distance == hop) for hop in range(1, max_hops + 1))
    reached = distances_from_each(graph, anchors, max_hops)
    return reached.groupBy(F.col("source_id").alias("anchor_id")).agg(
        F.array(*buckets).alias("at_distance"),
        F.count(distance).alias("reached"),
        F.avg(distance).alias("mean_distance"),
        F.coalesce(F.sum(1 / distance), F.lit(0.0)).alias("harmonic"),
    )


def _seed_origin_lanes(graph: CastGraph, origin: int, num_lanes: int) -> DataFrame:
    seed = {"batch": F.lit(0), "person_id": F.lit(origin).cast("bigint")}
    return build_grid(graph.spark, lane=range(num_lanes)).withColumns(seed)
