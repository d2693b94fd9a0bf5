"""K-core decomposition: a person's core number is the largest k whose k-core contains them.

Each estimate starts at the degree and is lowered to the largest k such that k neighbours have an
estimate of at least k, until convergence (Montresor, De Pellegrini and Miorandi, 2013). A person's
largest cast gives a lower bound, ``floor``, and estimates at that bound need no further updates.
Cross-group edges are shuffled once, and each iteration exchanges only small integers (see
:mod:`castgraph.operators.districts`). Neighbours within a home group are counted per core level
rather than expanded into pairs.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.districts import (
    Arrays,
    District,
    Districts,
    Zoning,
    channel,
    noted,
)
from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.homes import HomeGroups
from castgraph.operators.packets import sums


def core_numbers(graph: CastGraph) -> DataFrame:
    """Compute the ``degree`` and exact ``core`` number of each person with at least one edge."""
    home_groups = HomeGroups(graph)
    group_sizes = home_groups.residents(home_groups.rows.groupBy("home").count())
    people = (
        union_by_name(home_groups.graph.rows, group_sizes)
        .groupBy("person_id")
        .agg(
            F.max("home").alias("group"),
            (F.max("cast_size") - 1).alias("floor"),
            (F.max("count") - 1).alias("housemates"),
            (F.sum("cast_size") - F.max("count") + 1).alias("load"),
        )
    )
    zoning = Zoning(people, value_bytes=4)
    with Districts(zoning, _build_routes(home_groups, zoning), sums) as districts:
        step, num_updated = (
            districts.step(
                lambda district: _send_core_estimates(
                    district, _compute_degrees(district)
                )
            ),
            1,
        )
        while num_updated:
            inputs = districts.heard(step), noted(step, "core")
            previous_step, step = step, districts.step(
                _update_core_estimates, *inputs, fell=F.expr("sum(figures[0])")
            )
            previous_step.discard()
            num_updated = step.metrics["fell"]
        return districts.rows(
            lambda district: {
                "degree": _compute_degrees(district),
                "core": district.core,
            },
            "degree BIGINT, core INT",
            noted(step, "core"),
        )


def _build_routes(home_groups: HomeGroups, zoning: Zoning) -> DataFrame:
    """Build the routes that send each person's estimate to their neighbours in other groups.

    A home group that spans several districts also gets a channel for each level above its lower
    bound (at offset ``rise``), which counts the members whose estimate reaches that level.
    """
    cross_edges = home_groups.bridges().selectExpr(
        "src AS person_id", "src_home AS group", "dst"
    )
    people = zoning.people.rows.select("person_id", "group")
    senders = people.select(
        "*", *channel(people, "person_id", 0), F.lit(True).alias("sends")
    )
    receivers = cross_edges.select(
        "*", *channel(cross_edges, "dst", 0), F.lit(True).alias("receives")
    )
    routes = [
        union_by_name(senders, receivers.drop("dst")).withColumn("rise", F.lit(0))
    ]
    if zoning.split.count:
        split_group_edges = cross_edges.join(
            F.broadcast(zoning.split.rows), "group", "semi"
        )
        edge_counts = split_group_edges.groupBy("person_id", "group").count()
        level_offsets = edge_counts.selectExpr(
            "person_id", "group", "explode(sequence(1, int(count))) AS rise"
        )
        channel_exprs = [
            "bigint(rise) AS kind",
            "group AS key",
            "true AS sends",
            "true AS receives",
        ]
        routes.append(level_offsets.selectExpr("*", *channel_exprs))
    return union_by_name(*routes)


def _compute_degrees(district: District) -> np.ndarray:
    cross_edge_receivers = district.receives.person[district.receives.rise == 0]
    return district.housemates + np.bincount(
        cross_edge_receivers, minlength=district.size
    )


def _send_core_estimates(district: District, core: np.ndarray) -> Arrays:
    person = district.sends.person
    level_offset = district.sends.rise
    messages = np.where(
        level_offset == 0,
        core[person],
        core[person] >= district.floor[person] + level_offset,
    )
    return {"core": core.astype(np.int32), "sent": messages.astype(np.int32)[:, None]}


def _update_core_estimates(district: District) -> Arrays:
    """Lower each estimate to the highest level its neighbours support, never below ``floor``."""
    core = district.core
    lower_bound = district.floor
    routes = district.receives
    num_levels = core - lower_bound
    starts = np.cumsum(num_levels) - num_levels
    level_person = np.repeat(np.arange(district.size), num_levels)
    levels = (core + starts)[level_person] - np.arange(len(level_person))

    is_active = np.repeat(num_levels > 0, routes.counts)
    person = routes.person[is_active]
    level_offset = routes.rise[is_active]
    messages = district.heard[is_active, 0].astype(np.int64)
    level_index = np.maximum(core[person] - messages, 0)
    positions = (starts[person] + level_index)[
        (level_offset == 0) & (level_index < num_levels[person])
    ]
    cumulative_counts = np.cumsum(
        np.bincount(positions + 1, minlength=len(level_person) + 1)
    )
    cross_group_counts = cumulative_counts[1:] - cumulative_counts[starts[level_person]]

    _, group_index, group_sizes = np.unique(
        district.group, return_inverse=True, return_counts=True
    )
    first_at_level = np.searchsorted(
        np.sort(group_index << 32 | core), group_index[level_person] << 32 | levels
    )
    in_group_counts = np.cumsum(group_sizes)[group_index[level_person]] - first_at_level
    is_group_count = (0 < level_offset) & (level_offset <= num_levels[person])
    in_group_counts[
        (starts + num_levels)[person[is_group_count]] - level_offset[is_group_count]
    ] = messages[is_group_count]

    supported = level_person[cross_group_counts + in_group_counts - 1 >= levels]
    new_core = lower_bound + np.bincount(supported, minlength=district.size)
    return _send_core_estimates(district, new_core) | {
        "figures": np.array([np.sum(new_core < core)], float)
    }
