"""Centrality measures: shortest path counts, betweenness and PageRank."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.defaults import MAX_HOPS
from castgraph.operators.circles import sum_over_neighbors, partition_neighborhoods
from castgraph.operators.districts import Arrays, District, noted
from castgraph.operators.frames import number_rows, union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.links import Links
from castgraph.operators.traversal import single_seed
from castgraph.workspace import Stage, stage

_SEARCH_KEY = ["person_id", "source_id"]
_SOURCES_PER_BATCH = 32
# Guard bits kept beyond what the tolerance requires. Rounding helps the estimates compress well.
_SPARE_DIGITS = 26


def shortest_chain_counts(
    graph: CastGraph, origin: int, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Count ``predecessors`` and shortest paths (``chains``) per person 1 to ``max_hops`` away."""
    levels = _count_shortest_paths(
        Links(graph), single_seed(graph.spark, origin), max_hops
    )
    counts = union_by_name(
        *(
            level.rows.withColumn("distance", F.lit(hop))
            for hop, level in enumerate(levels)
        )
    )
    return counts.where("distance > 0").select(
        "person_id", "distance", "predecessors", "chains"
    )


def betweenness(
    graph: CastGraph, sources: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compute each linked person's betweenness centrality from ``sources`` (Brandes, 2001).

    A forward BFS counts shortest paths by level, then a backward pass accumulates dependencies.
    Sources are processed in batches, with one column of the value matrix per source.
    """
    links = Links(graph)
    indexed_sources = stage(
        number_rows(sources.select("person_id").distinct(), ["person_id"], "source")
    )
    batch_size = max(min(indexed_sources.count, _SOURCES_PER_BATCH), 1)
    with partition_neighborhoods(links, indexed_sources.rows, batch_size) as partitions:
        score_inputs = []
        for batch_start in range(1, indexed_sources.count + 1, batch_size):
            levels = [
                partitions.step(
                    partial(
                        _init_path_counts, sources=batch_start + np.arange(batch_size)
                    )
                )
            ]
            while len(levels) <= max_hops and levels[-1].metrics.get("reached", 1):
                inputs = partitions.heard(levels[-1]), noted(levels[-1], "seen")
                reached = F.expr("sum(figures[0])")
                levels.append(
                    partitions.step(_propagate_path_counts, *inputs, reached=reached)
                )
            messages = []
            for level in reversed(levels[1:]):
                accumulated = partitions.step(
                    _accumulate_dependencies,
                    noted(level, "chains"),
                    *messages,
                    *score_inputs
                )
                messages, score_inputs = [partitions.heard(accumulated)], [
                    noted(accumulated, "loads")
                ]
                level.discard()
        return partitions.rows(
            lambda district: {"betweenness": _get_loads(district)},
            "betweenness DOUBLE",
            *score_inputs
        )


def _init_path_counts(district: District, sources: np.ndarray) -> Arrays:
    seen = district.source[:, None] == sources
    return {"seen": seen, "sent": seen[district.sends.person].astype(float)}


def _propagate_path_counts(district: District) -> Arrays:
    # Senders are never on the current level, so their own values need not be subtracted.
    path_counts = np.where(district.seen, 0, sum_over_neighbors(district, own=0))
    return {
        "chains": path_counts,
        "seen": district.seen | (path_counts > 0),
        "sent": path_counts[district.sends.person],
        "figures": np.array([np.count_nonzero(path_counts)], float),
    }


def _accumulate_dependencies(district: District) -> Arrays:
    path_counts = district.chains
    dependency = path_counts * (
        sum_over_neighbors(district, own=0) if len(district.heard) else 0
    )
    per_path = np.divide(
        dependency + 1,
        path_counts,
        out=np.zeros_like(path_counts),
        where=path_counts > 0,
    )
    return {
        "loads": _get_loads(district) + dependency.sum(axis=1),
        "sent": per_path[district.sends.person],
    }


def _get_loads(district: District) -> np.ndarray:
    return getattr(district, "loads", np.zeros(district.size))


def _count_shortest_paths(
    links: Links, sources: DataFrame, max_hops: int
) -> list[Stage]:
    """Run a BFS from each source and return its levels with shortest path counts."""
    seeds = sources.select(
        "person_id",
        F.col("person_id").alias("source_id"),
        F.lit(0).cast("bigint").alias("predecessors"),
        F.lit(1).cast("bigint").alias("chains"),
    )
    levels = [stage(seeds.distinct())]
    with links.pinned():
        while levels[-1].count and len(levels) <= max_hops:
            frontier = levels[-1].rows.withColumn("predecessors", F.lit(1))
            sums = links.neighbour_sums(
                frontier, levels[-1].count, ["source_id"], levels[0].count
            )
            recently_visited = union_by_name(*(level.rows for level in levels[-2:]))
            levels.append(stage(sums.join(recently_visited, _SEARCH_KEY, "anti")))
    return levels


def pagerank(
    graph: CastGraph, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each linked person's PageRank ``score``, with relative error at most ``tolerance``.

    Chebyshev acceleration, valid because the graph is undirected, needs about a third of the steps
    of plain power iteration. Each new estimate extrapolates from the previous one through the score
    of the current one. Iteration stops once the residual bounds every person's relative error.
    """
    links = Links(graph)
    degrees = stage(links.degrees(), total=F.sum("degree"))
    teleport = (1 - damping) / max(degrees.count, 1)
    resolution = teleport * tolerance / 2**_SPARE_DIGITS
    initial_share = 1 / (degrees.metrics["total"] or 1)

    def send_shares(district: District, shares: np.ndarray | float) -> Arrays:
        rounding_unit = np.exp2(np.floor(np.log2(resolution / district.degree)))
        rounded = np.rint(shares / rounding_unit) * rounding_unit
        return {"shares": rounded, "sent": rounded[district.sends.person, None]}

    def compute_scores(district: District) -> np.ndarray:
        return (
            teleport
            + damping * sum_over_neighbors(district, district.shares[:, None])[:, 0]
        )

    def run_iteration(district: District, weight: float) -> Arrays:
        score = compute_scores(district)
        degree = district.degree
        prev_shares = district.earlier
        residual = np.abs(score - district.shares * degree)
        error_terms = np.max(
            [residual, residual / degree, degree / np.maximum(score, teleport)], axis=1
        )
        return send_shares(
            district, prev_shares + weight * (score / degree - prev_shares)
        ) | {"figures": error_terms}

    error_bound = _relative_error_bound(teleport, damping)
    weight, next_weight = 1.0, 2 / (2 - damping**2)
    with partition_neighborhoods(links, degrees.rows, columns=1) as partitions:
        previous = current = partitions.step(partial(send_shares, shares=initial_share))
        while True:
            inputs = partitions.heard(current), noted(current, "shares")
            prev_input = noted(previous, "shares", "earlier")
            updated = partitions.step(
                partial(run_iteration, weight=weight),
                *inputs,
                prev_input,
                error=error_bound
            )
            if (updated.metrics["error"] or 0) <= tolerance / (1 + tolerance):
                return partitions.rows(
                    lambda district: {"score": compute_scores(district)},
                    "score DOUBLE",
                    *inputs
                )
            if previous is not current:
                previous.discard()
            previous, current = current, updated
            weight, next_weight = next_weight, 1 / (1 - damping**2 * next_weight / 4)


def _relative_error_bound(teleport: float, damping: float) -> Column:
    """Return an aggregate expression for the tighter of two bounds on each score's relative error.

    A residual below some fraction of the teleport share gives an error below that fraction of the
    score. A residual below some multiple of the degree grows by at most 1 / (1 - damping).
    """
    residual, residual_per_degree, degree_per_score = (
        F.max(F.col("figures")[i]) for i in range(3)
    )
    return F.least(
        residual / teleport, residual_per_degree * degree_per_score / (1 - damping)
    )
