"""Shortest path reconstruction, title distances and articulation points relative to an origin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.defaults import MAX_HOPS
from castgraph.operators.components import label_components
from castgraph.operators.frames import symmetrize_pairs, union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.joins import broadcast_if_small
from castgraph.operators.traversal import hops_from
from castgraph.workspace import stage

# Sentinel parent id for the origin's own titles.
_NO_TITLE = -1


def title_distances(
    graph: CastGraph, origin: int, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return each title's minimum distance and the smallest cast member id at that distance."""
    nearest_members = _nearest_member_per_title(
        graph, hops_from(graph, origin, max_hops)
    )
    titles = graph.titles.join(nearest_members, "title_id", "left")
    return titles.select("title", "cast_size", "distance", "nearest_id")


def shortest_paths(
    graph: CastGraph, origin: int, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return one shortest path (``chain`` of ids, ``titles``) per person 1 to ``max_hops`` away."""
    tree = _build_search_tree(graph, origin, hops_from(graph, origin, max_hops - 1))
    tree_edges = tree.join(graph.titles, "title_id").select(
        "person_id",
        "distance",
        "parent",
        F.array("person_id").alias("chain"),
        F.array("title").alias("titles"),
    )
    paths = _trace_to_origin(tree_edges, origin, ["chain", "titles"])
    full_path = F.array_prepend("chain", F.col("parent")).alias("chain")
    return paths.select("person_id", "distance", full_path, "titles")


def find_articulation_points(graph: CastGraph, origin: int) -> DataFrame:
    """Find people on every path from the origin to someone else, and count their ``dependents``.

    The BFS tree is built over titles. Each title is attached via its nearest member to the title
    through which that person was reached. Any other membership closes a cycle, and titles on shared
    cycles form a *block* that removing one person cannot disconnect (Tarjan and Vishkin, 1985).
    Everyone in the subtrees of a block's root titles depends on the person they are attached via.
    """
    linked = graph.linked()
    with linked.pinned():
        nearest_members = stage(
            _nearest_member_per_title(linked, hops_from(linked, origin, max_hops=None))
        ).rows
        parent_title = F.min_by("title_id", F.struct("distance", "title_id")).alias(
            "parent"
        )
        reached = stage(
            linked.casts_of(nearest_members.drop("nearest_id"))
            .groupBy("person_id")
            .agg(parent_title)
        )
        memberships = linked.titles_of(reached.rows, reached.count).where(
            "title_id != parent"
        )
        nearest_lookup = broadcast_if_small(
            nearest_members.drop("distance"), graph.title_count
        )
        non_tree_edges = memberships.join(nearest_lookup, "title_id").where(
            "person_id != nearest_id"
        )
        cycle_edges = stage(
            non_tree_edges.select("title_id", "parent").toDF("a", "b")
        ).rows
    parent_lookup = broadcast_if_small(
        reached.rows.toDF("nearest_id", "parent"), reached.count
    )
    tree_edges = nearest_members.join(parent_lookup, "nearest_id").select(
        "title_id",
        F.when(F.col("distance") > 0, F.col("parent"))
        .otherwise(_NO_TITLE)
        .alias("parent"),
        F.array("title_id").alias("titles"),
        F.array("nearest_id").alias("chain"),
    )
    paths = _trace_to_origin(tree_edges, _NO_TITLE, ["titles", "chain"], "title_id")

    blocks = label_components(_find_cycle_title_pairs(cycle_edges, paths)).toDF(
        "title_id", "block"
    )
    title_blocks = nearest_members.join(blocks, "title_id", "left")
    title_blocks = stage(
        title_blocks.withColumn("block", F.coalesce("block", "title_id"))
    ).rows
    block_depths = stage(
        title_blocks.groupBy("block").agg(F.min("distance").alias("distance"))
    ).rows
    block_roots = title_blocks.where("distance > 0").join(
        block_depths, ["block", "distance"], "semi"
    )
    child_counts = reached.rows.groupBy(F.col("parent").alias("title_id")).count()
    subtree_sizes = (
        paths.join(child_counts, "title_id")
        .select(F.explode("titles").alias("title_id"), "count")
        .groupBy("title_id")
        .agg(F.sum("count").alias("count"))
    )
    return (
        block_roots.join(subtree_sizes, "title_id")
        .groupBy(F.col("nearest_id").alias("person_id"))
        .agg(F.sum("count").alias("dependents"))
    )


def _nearest_member_per_title(graph: CastGraph, reached: DataFrame) -> DataFrame:
    nearest = F.min(F.struct("distance", F.col("person_id").alias("nearest_id"))).alias(
        "entry"
    )
    return (
        graph.titles_of(reached)
        .groupBy("title_id")
        .agg(nearest)
        .select("title_id", "entry.*")
    )


def _build_search_tree(graph: CastGraph, origin: int, reached: DataFrame) -> DataFrame:
    """Assign a ``parent`` one hop closer to everyone who shares a title with a reached person."""
    tree_edge = F.struct(
        (F.col("distance") + 1).alias("distance"),
        F.col("nearest_id").alias("parent"),
        "title_id",
    )
    casts = graph.casts_of(_nearest_member_per_title(graph, reached)).where(
        F.col("person_id") != origin
    )
    return (
        casts.groupBy("person_id")
        .agg(F.min(tree_edge).alias("step"))
        .select("person_id", "step.*")
    )


def _trace_to_origin(
    tree_edges: DataFrame,
    origin: int,
    array_cols: list[str],
    node_col: str = "person_id",
) -> DataFrame:
    """Prepend ancestors' ``array_cols`` by pointer jumping until every ``parent`` is the origin."""
    is_unfinished = F.col("parent") != origin
    state = stage(tree_edges, unfinished=F.count_if(is_unfinished))
    while state.metrics["unfinished"]:
        parents = state.rows.select(
            F.col(node_col).alias("parent"),
            F.struct("parent", *array_cols).alias("above"),
        )
        concat_exprs = {name: F.concat(f"above.{name}", name) for name in array_cols}
        extended = (
            state.rows.where(is_unfinished)
            .join(parents, "parent")
            .withColumns({"parent": F.col("above.parent"), **concat_exprs})
            .drop("above")
        )
        updated_paths = union_by_name(state.rows.where(~is_unfinished), extended)
        previous = state
        state = stage(updated_paths, unfinished=F.count_if(is_unfinished))
        previous.discard()
    return state.rows


def _find_cycle_title_pairs(cycle_edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Return cycle-closing title pairs ``(a, b)``, plus each title paired with its cycle ancestors."""
    person_paths = paths.select("title_id", "chain")
    fork_depths = (
        cycle_edges.join(person_paths.toDF("a", "chain_a"), "a")
        .join(person_paths.toDF("b", "chain_b"), "b")
        .select("a", "b", F.size(F.array_intersect("chain_a", "chain_b")).alias("fork"))
    )
    min_depths = (
        symmetrize_pairs(fork_depths, "a", "b")
        .groupBy("src")
        .agg(F.min("fork"))
        .toDF("title_id", "fork")
    )
    # A cycle includes every title below the lowest common ancestor (the last person on both paths).
    cycle_titles = F.slice("titles", F.col("fork"), F.size("titles"))
    ancestor_pairs = paths.join(min_depths, "title_id").select(
        "title_id", F.explode(cycle_titles)
    )
    return union_by_name(cycle_edges, ancestor_pairs.toDF("a", "b"))
