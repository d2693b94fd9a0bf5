"""Connected components and spanning forests by randomized graph contraction.

In each pass every node points to the neighbor with the smallest random hash, which removes most of
the nodes regardless of topology (based on Bögeholz, Brand and Todor, 2020). Unlike label
propagation, the number of passes is logarithmic in the graph size even for a long path, and each
pass processes a smaller table than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import symmetrize_pairs, union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.joins import broadcast_if_small
from castgraph.operators.links import Links
from castgraph.operators.repeats import RepeatPairs
from castgraph.workspace import Stage, stage

# Extra pointer hops per pass. Runs of decreasing random hashes are rarely longer than this.
_JUMPS = 5


def label_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the edges ``(a, b)`` a representative of its component as ``label``.

    Self-loops are ignored, so nodes with no other edges are omitted.
    """
    remaining = stage(_normalize_edges(edges).distinct())
    contractions: list[Stage] = []
    while remaining.count:
        contractions.append(_merge_neighbours(remaining.rows, salt=len(contractions)))
        previous = remaining
        remaining = stage(
            _relabel_endpoints(remaining.rows, contractions[-1]).distinct()
        )
        previous.discard()

    labels = remaining.rows.select(F.col("a").alias("node"), F.col("b").alias("label"))
    max_label_rows = 0
    for contraction in reversed(contractions):
        label_lookup = broadcast_if_small(
            labels.toDF("label", "onward"), max_label_rows
        )
        labels = contraction.rows.join(label_lookup, "label", "left").select(
            "node", F.coalesce("onward", "label").alias("label")
        )
        max_label_rows = contraction.count
    return labels


def connected_components(graph: CastGraph) -> DataFrame:
    """Return each person's ``component_id`` (smallest member id) and ``component_size``."""
    home_titles = stage(
        graph.rows.groupBy("person_id").agg(F.max("title_id").alias("node"))
    )
    # Each person connects their titles, so run on the title graph, which has fewer nodes.
    title_edges = (
        graph.titles_of(home_titles.rows, home_titles.count)
        .select("node", "title_id")
        .toDF("a", "b")
    )
    labelled = home_titles.rows.join(
        stage(label_components(title_edges)).rows, "node", "left"
    )
    groups = labelled.select("person_id", F.coalesce("label", "node").alias("label"))
    return assign_group_ids(groups, "component")


def assign_group_ids(members: DataFrame, kind: str) -> DataFrame:
    """Replace ``label`` with ``<kind>_id`` (the group's smallest person id) and ``<kind>_size``."""
    members = stage(members).rows
    groups = members.groupBy("label").agg(
        F.min("person_id").alias(f"{kind}_id"), F.count("*").alias(f"{kind}_size")
    )
    return members.join(stage(groups).rows, "label").drop("label")


def strongest_tie_forest(graph: CastGraph) -> DataFrame:
    """Compute the maximum spanning forest by ``shared_titles`` using Borůvka's algorithm.

    Ties go to smaller ids. Among edges with one shared title, those incident to a cast's smallest
    id therefore sort first and connect the whole cast, so the others need not be generated.
    """
    links = Links(graph)
    star_centers = links.graph.rows.groupBy("title_id").agg(
        F.min("person_id").alias("person_a")
    )
    star_edges = links.graph.casts_of(star_centers).select(
        "person_a",
        F.col("person_id").alias("person_b"),
        F.lit(1).alias("shared_titles"),
    )
    sort_key = F.struct(
        (-F.col("shared_titles")).alias("weakness"), "person_a", "person_b"
    )
    candidates = union_by_name(RepeatPairs(links).leading(1), star_edges).select(
        "person_a", "person_b", sort_key
    )

    remaining = _deduplicate_edges(_normalize_edges(candidates.toDF("a", "b", "link")))
    forest_edges = [remaining.rows.limit(0)]
    while remaining.count:
        best_edge = F.min(F.struct("link", F.col("dst").alias("b"))).alias("choice")
        per_node = (
            symmetrize_pairs(remaining.rows, "a", "b")
            .groupBy(F.col("src").alias("a"))
            .agg(best_edge)
        )
        forest_edges.append(stage(per_node.select("a", "choice.b", "choice.link")).rows)
        contraction = _merge_neighbours(forest_edges[-1], salt=len(forest_edges))
        previous = remaining
        remaining = _deduplicate_edges(_relabel_endpoints(remaining.rows, contraction))
        previous.discard()
    forest = union_by_name(*forest_edges).select("link.*").distinct()
    return forest.select(
        "person_a", "person_b", (-F.col("weakness")).alias("shared_titles")
    )


def _deduplicate_edges(edges: DataFrame) -> Stage:
    return stage(edges.groupBy("a", "b").agg(F.min("link").alias("link")))


def _merge_neighbours(edges: DataFrame, salt: int) -> Stage:
    """Map each ``node`` to a ``label`` by following the minimum-hash neighbor for a few hops.

    Each walk eventually alternates between two nodes, the smaller of which becomes the label.
    """
    directed_edges = symmetrize_pairs(edges.select("a", "b"), "a", "b")
    min_hash_neighbor = F.min_by("dst", F.xxhash64(F.lit(f"pass {salt}"), "dst"))
    pointers = stage(
        directed_edges.groupBy("src").agg(min_hash_neighbor).toDF("here", "next")
    )
    pointer_lookup = broadcast_if_small(pointers.rows, pointers.count)
    walks = pointers.rows.withColumn("node", F.col("here"))
    for _ in range(_JUMPS):
        walks = walks.select("node", F.col("next").alias("here")).join(
            pointer_lookup, "here"
        )
    return stage(walks.select("node", F.least("here", "next").alias("label")))


def _relabel_endpoints(edges: DataFrame, contraction: Stage) -> DataFrame:
    for endpoint in ("a", "b"):
        labels = broadcast_if_small(
            contraction.rows.toDF(endpoint, "label"), contraction.count
        )
        edges = (
            edges.join(labels, endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return _normalize_edges(edges)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").withColumns(
        {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    )
