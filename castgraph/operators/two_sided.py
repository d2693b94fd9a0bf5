"""Shortest-path distances for many pairs of people, using bidirectional breadth-first search.

Each iteration advances half a hop, from people to their titles or from titles to their casts, and
always expands the cheaper frontier. As a result, large casts and hubs are usually reached from the
other side rather than expanded. A pair is done as soon as its frontiers meet or one is empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import CastGraph, Memberships
from castgraph.operators.joins import broadcast_if_small
from castgraph.workspace import Stage, stage

_PAIR_COLUMNS = ["person_a", "person_b"]


def bidirectional_search(
    graph: CastGraph, pairs: DataFrame, max_hops: int
) -> DataFrame:
    """Return the ``distance`` of each distinct pair ``person_a`` < ``person_b`` within ``max_hops``."""
    linked = graph.linked()
    title_counts = stage(
        linked.rows.groupBy("person_id").agg(F.count("*").alias("career"))
    )
    endpoints = F.posexplode(F.array(*_PAIR_COLUMNS)).alias("end", "person_id")
    seeds = pairs.select(*_PAIR_COLUMNS, endpoints).join(title_counts.rows, "person_id")
    seed_exprs = [
        "end",
        "0 AS depth",
        "person_id AS node",
        "career AS cost",
        "false AS met",
    ]
    levels = [stage(seeds.selectExpr(*_PAIR_COLUMNS, *seed_exprs))]
    frontiers = [_advance_frontiers(levels[0].rows)]
    # A person with a single title can only be a path's endpoint, never an intermediate node.
    leaf_endpoints = (
        levels[0]
        .rows.where("cost = 1")
        .selectExpr("node AS person_id", "cost AS career")
    )
    eligible_people = union_by_name(
        title_counts.rows.where("career > 1"), leaf_endpoints.distinct()
    )
    edges_with_costs = stage(
        linked.titles_of(eligible_people, title_counts.count).drop("year")
    )
    memberships = Memberships(
        edges_with_costs.rows, edges_with_costs.count, graph.title_count
    )
    with memberships.pinned():
        while frontiers[-1].metrics["open"] and len(levels) <= 2 * max_hops:
            level = _expand_half_step(memberships, levels, frontiers[-1])
            levels.append(
                stage(level.where("met") if len(levels) == 2 * max_hops else level)
            )
            frontiers.append(_advance_frontiers(levels[-1].rows, frontiers[-1].rows))
    distance = F.expr("int((mover.depth + waiter.depth) div 2)").alias("distance")
    result = stage(
        union_by_name(*(frontier.rows for frontier in frontiers))
        .where("met")
        .select(*_PAIR_COLUMNS, distance)
    )
    for intermediate in (title_counts, edges_with_costs, *levels, *frontiers):
        intermediate.discard()
    return result.rows


def _advance_frontiers(
    level: DataFrame, previous_frontiers: DataFrame | None = None
) -> Stage:
    """Compute the search state of each pair whose frontiers are both non-empty.

    ``met`` is whether the frontiers intersect, ``mover`` is the one to expand next and ``waiter``
    is the other. Both structs hold the ``cost`` of the next half step, the endpoint index ``end``
    and the ``depth``.
    """
    if previous_frontiers is not None:
        level = union_by_name(
            level,
            previous_frontiers.where("NOT met").select(*_PAIR_COLUMNS, "waiter.*"),
        )
    frontier_stats = [
        F.expr(
            f"struct(sum(cost) FILTER (WHERE end = {end}) AS cost, {end} AS end, "
            f"max(depth) FILTER (WHERE end = {end}) AS depth)"
        )
        for end in (0, 1)
    ]
    frontier_columns = F.least(*frontier_stats).alias("mover"), F.greatest(
        *frontier_stats
    ).alias("waiter")
    frontiers = level.groupBy(*_PAIR_COLUMNS).agg(
        *frontier_columns, F.bool_or("met").alias("met")
    )
    is_active = ~F.col("met")
    expansion_cost = F.sum(F.when(is_active, F.col("mover.cost")))
    return stage(
        frontiers.where("mover.cost IS NOT NULL"),
        open=F.count_if(is_active),
        work=expansion_cost,
    )


def _expand_half_step(
    memberships: Memberships, levels: list[Stage], frontiers: Stage
) -> DataFrame:
    """Expand each pair's cheaper frontier. Nodes are people at even depths and titles at odd ones."""
    active_pairs = broadcast_if_small(
        frontiers.rows.where("NOT met").drop("met"), frontiers.count
    )
    visited = (
        union_by_name(*(level.rows for level in levels))
        .drop("met")
        .join(active_pairs, _PAIR_COLUMNS)
    )
    frontier_nodes = visited.where("end = mover.end AND depth = mover.depth")
    people, titles = (
        frontier_nodes.where(F.col("depth") % 2 == parity).selectExpr(
            *_PAIR_COLUMNS, "end", "depth", node_expr
        )
        for parity, node_expr in enumerate(["node AS person_id", "node AS title_id"])
    )
    expansion_cost = frontiers.metrics["work"]
    candidates = union_by_name(
        memberships.titles_of(people, expansion_cost).selectExpr(
            "*", "title_id AS node", "cast_size AS cost"
        ),
        memberships.by_title.join(titles, expansion_cost).selectExpr(
            "*", "person_id AS node", "career AS cost"
        ),
    )
    # The graph is bipartite: a step can only revisit the previous level, and the frontiers can only
    # meet when they hold the same node type.
    in_previous_level = F.expr("end = mover.end AND depth = mover.depth - 1")
    in_opposite_frontier = F.expr("end = waiter.end AND depth = waiter.depth") & F.lit(
        len(levels) % 2 == 0
    )
    visited_flags = visited.where(in_previous_level | in_opposite_frontier).select(
        *_PAIR_COLUMNS, "node", in_opposite_frontier.alias("met")
    )
    agg_exprs = (F.max(name).alias(name) for name in ("end", "depth", "cost", "met"))
    return (
        union_by_name(candidates, visited_flags)
        .groupBy(*_PAIR_COLUMNS, "node")
        .agg(*agg_exprs)
        .where("cost IS NOT NULL AND coalesce(met, cost > 1)")
        .withColumns({"depth": F.col("depth") + 1, "met": F.col("met").isNotNull()})
    )
