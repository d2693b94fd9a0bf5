"""Answer requests for the shortest-path distance between two named people."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.defaults import MAX_HOPS
from castgraph.operators.frames import symmetrize_pairs, ordered_pair, union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.joins import broadcast_if_small
from castgraph.operators.lanes import (
    LANES_PER_BATCH,
    assign_lanes,
    distances_from_each,
    in_lane,
    search_lanes,
)
from castgraph.operators.two_sided import bidirectional_search
from castgraph.workspace import stage

_PAIR = ["person_a", "person_b"]
# Bidirectional search is cheaper for people who appear in less than this fraction of the pairs.
_POPULAR_SHARE = 0.002


def get_requested_names(requests: DataFrame) -> DataFrame:
    """Return both names of every request as ``asked_name``."""
    return requests.select(
        F.explode(F.array("from_name", "to_name")).alias("asked_name")
    )


def resolve_names(requests: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Resolve both names of each request to the smallest matching id and the match count."""
    for side in ("from", "to"):
        matches = name_lookup.toDF(f"{side}_name", f"{side}_id", f"{side}_matches")
        requests = requests.join(matches, f"{side}_name", "left").fillna(
            0, [f"{side}_matches"]
        )
    return requests.select(
        "request_id", "from_id", "from_matches", "to_id", "to_matches"
    )


def has_unknown_name() -> Column:
    """Return whether either name of a resolved request has no match."""
    return F.col("from_id").isNull() | F.col("to_id").isNull()


def pair_distances(
    graph: CastGraph, pairs: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compute the ``distance`` of each pair ``person_a`` <= ``person_b`` within ``max_hops``.

    Requests are skewed towards a few people. One search from each of them covers all their pairs,
    and the remaining pairs use bidirectional search.
    """
    requested = stage(pairs.distinct())
    same_person = requested.rows.where("person_a = person_b").withColumn(
        "distance", F.lit(0)
    )
    pairs = requested.rows.where("person_a != person_b")
    directed_pairs = symmetrize_pairs(pairs)
    frequent = (
        directed_pairs.groupBy("src")
        .count()
        .where(F.col("count") >= requested.count * _POPULAR_SHARE)
    )
    most_requested = frequent.orderBy(F.desc("count"), "src").limit(LANES_PER_BATCH)
    lanes = assign_lanes(most_requested.select("src"), ["src"])
    popular = broadcast_if_small(lanes.rows, lanes.count)

    seeds = lanes.rows.withColumnRenamed("src", "person_id")
    reached = search_lanes(graph.linked(), seeds, max_hops)
    popular_distances = (
        directed_pairs.join(popular, "src")
        .join(reached.withColumnRenamed("person_id", "dst"), ["dst", "batch"])
        .where(in_lane())
        .select(*ordered_pair("src", "dst"), "distance")
        .distinct()
    )
    for person_col in _PAIR:
        pairs = pairs.join(popular, F.col(person_col) == F.col("src"), "anti")
    return union_by_name(
        same_person, popular_distances, bidirectional_search(graph, pairs, max_hops)
    )


def answer_requests(graph: CastGraph, resolved: DataFrame) -> DataFrame:
    """Return each resolved request's ``status``, and its ``distance`` if within six hops."""
    request_pairs = _get_request_pairs(resolved)
    distances = stage(pair_distances(graph, request_pairs.select(*_PAIR))).rows
    status = F.when(F.col("distance").isNull(), "not_within_six").otherwise("found")
    answered = request_pairs.join(distances, _PAIR, "left").withColumn("status", status)
    unknown = resolved.where(has_unknown_name()).withColumn(
        "status", F.lit("unknown_name")
    )
    return union_by_name(answered, unknown).select("request_id", "status", "distance")


def bound_request_distances(
    graph: CastGraph, resolved: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Bound each request's distance by the triangle inequality, using ``anchors`` as landmarks."""
    request_pairs = _get_request_pairs(resolved)
    distances = distances_from_each(graph, anchors, max_hops=None)
    bounds = stage(
        request_pairs.select(*_PAIR)
        .distinct()
        .join(distances.toDF("source_id", "person_a", "to_a"), "person_a")
        .join(
            distances.toDF("source_id", "person_b", "to_b"), ["person_b", "source_id"]
        )
        .groupBy(*_PAIR)
        .agg(
            F.max(F.abs(F.col("to_a") - F.col("to_b"))).alias("lower_bound"),
            F.min(F.col("to_a") + F.col("to_b")).alias("upper_bound"),
        )
    ).rows
    same_person = F.col("person_a") == F.col("person_b")
    return request_pairs.join(bounds, _PAIR, "left").select(
        "request_id",
        F.when(same_person, 0).otherwise(F.col("lower_bound")).alias("lower_bound"),
        F.when(same_person, 0).otherwise(F.col("upper_bound")).alias("upper_bound"),
    )


def _get_request_pairs(resolved: DataFrame) -> DataFrame:
    known = resolved.where(~has_unknown_name())
    return stage(known.select("request_id", *ordered_pair("from_id", "to_id"))).rows
