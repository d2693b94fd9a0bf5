"""Triangle counting: how often two collaborators of one person have also worked together."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.homes import HomeGroups
from castgraph.operators.joins import shuffle_partitions
from castgraph.workspace import stage


def enumerate_triangles(edges: DataFrame) -> DataFrame:
    """List each triangle in symmetric ``edges`` once, as an edge ``src``-``dst`` with ``thirds``.

    Each edge is oriented towards its higher-degree endpoint. This bounds every adjacency list by
    the square root of the edge count, so a hub's full neighbourhood is never collected (Schank and
    Wagner, 2005).
    """
    return _intersect_adjacency_lists(
        _build_oriented_adjacency(edges.select("src", "dst"))
    )


def _build_oriented_adjacency(edges: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Per ``src``, compute ``agg_exprs`` and list higher-ranked neighbours in ascending rank."""
    num_partitions = shuffle_partitions(edges.sparkSession)
    with_degrees = (
        edges.withColumn("dst_degree", F.count("*").over(Window.partitionBy("dst")))
        .repartition(num_partitions, "src")
        .withColumn("src_degree", F.count("*").over(Window.partitionBy("src")))
    )
    src_rank = F.struct("src_degree", "src")
    dst_rank = F.struct("dst_degree", "dst")
    successors = F.sort_array(F.collect_list(F.when(src_rank < dst_rank, dst_rank)))[
        "dst"
    ]
    return stage(
        with_degrees.groupBy("src").agg(successors.alias("above"), *agg_exprs)
    ).rows


def _intersect_adjacency_lists(adjacency: DataFrame) -> DataFrame:
    """Intersect the adjacency lists of each edge's endpoints to find the third vertices.

    The third vertex ranks above both endpoints, so only the list suffix after ``dst`` is joined.
    """
    edges = adjacency.select(
        "src", "above", F.posexplode("above").alias("place", "dst")
    )
    edges = edges.withColumn(
        "above", F.slice("above", F.col("place") + 2, F.size("above"))
    )
    dst_adjacency = adjacency.selectExpr("src AS dst", "above AS above_dst")
    joined = edges.where("size(above) > 0").join(dst_adjacency, "dst")
    return joined.select(
        "src", "dst", F.array_intersect("above", "above_dst").alias("thirds")
    )


def clustering_coefficients(graph: CastGraph) -> DataFrame:
    """Compute each linked person's exact triangle count and local clustering coefficient."""
    homes = HomeGroups(graph)
    adjacency = _build_bridge_adjacency(homes)
    triangles = _intersect_adjacency_lists(adjacency).withColumn(
        "third", F.explode_outer("thirds")
    )
    cross_home = triangles.where(F.col("third").isNotNull()).select(
        F.explode(F.array("src", "dst", "third")).alias("person_id"),
        F.lit(1).alias("triangles"),
    )
    totals = (
        union_by_name(_at_home(homes, adjacency), cross_home)
        .groupBy("person_id")
        .agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))
    )
    wedges = F.col("degree") * (F.col("degree") - 1) / 2
    return totals.withColumn("coefficient", F.try_divide("triangles", wedges))


def transitivity(graph: CastGraph) -> DataFrame:
    """Return one row with exact ``wedges`` and ``triangles`` counts and the ``transitivity``.

    Triangles with at least two vertices in one home group are derived from counts, which covers
    the large casts. Only triangles that span three home groups are enumerated.
    """
    homes = HomeGroups(graph)
    adjacency = _build_bridge_adjacency(homes, per_person=False)
    person_counts = (
        _at_home(homes, adjacency)
        .groupBy("person_id")
        .agg(
            F.expr("sum(degree) * (sum(degree) - 1) div 2").alias("wedges"),
            F.sum("triangles").alias("corners"),
        )
    )
    cross_home = _intersect_adjacency_lists(adjacency).select(
        F.size("thirds").alias("across")
    )
    partials = union_by_name(person_counts.drop("person_id"), cross_home)
    totals = partials.agg(
        *(F.sum(name).alias(name) for name in partials.columns)
    ).fillna(0)
    triangles = F.expr("corners div 3") + F.col("across")
    return totals.select(
        "wedges",
        triangles.alias("triangles"),
        F.try_divide(triangles * 3, "wedges").alias("transitivity"),
    )


def _build_bridge_adjacency(homes: HomeGroups, per_person: bool = True) -> DataFrame:
    """Build oriented adjacency lists of cross-home edges, with degree and two-home triangle counts.

    If ``per_person`` is false, all three vertex counts of a triangle are assigned to the vertex
    outside the shared home group, so no cross-home edge has to carry a count.
    """
    # A person linked to k people in another home group forms a triangle with each pair of them.
    # Those k get their counts via the cross-home edge, and the external person via a self-loop.
    self_loops = homes.rows.selectExpr(
        "person_id AS src", "person_id AS dst", "home AS src_home"
    )
    edges = union_by_name(self_loops, homes.bridges()).repartition(
        shuffle_partitions(self_loops.sparkSession), "dst"
    )
    peer_counts = edges.selectExpr(
        "src", "dst", "count(*) OVER (PARTITION BY dst, src_home) - 1 AS mates"
    )
    external_count = F.expr("sum(mates) OVER (PARTITION BY dst) div 2")
    loop_weight, edge_weight = (
        (external_count, F.col("mates"))
        if per_person
        else (external_count * 3, F.lit(0))
    )
    triangles = F.when(F.col("src") == F.col("dst"), loop_weight).otherwise(edge_weight)
    agg_exprs = (F.count("*") - 1).alias("degree"), F.sum("corners").alias("triangles")
    return _build_oriented_adjacency(
        peer_counts.withColumn("corners", triangles), *agg_exprs
    )


def _at_home(homes: HomeGroups, adjacency: DataFrame) -> DataFrame:
    """Return per-person partial counts of ``degree`` and of ``triangles`` in one or two homes."""
    per_home = homes.rows.groupBy("home").agg(
        (F.count("*") - 1).alias("degree"),
        F.expr("(count(*) - 1) * (count(*) - 2) div 2").alias("triangles"),
    )
    bridge_counts = adjacency.selectExpr("src AS person_id", "degree", "triangles")
    return union_by_name(homes.residents(per_home).drop("home"), bridge_counts)
