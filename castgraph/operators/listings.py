"""Explicit listings of the graph: titles, casts, edge lists and adjacency lists.

Use these when the listing itself is the output. Traversals and metrics do not depend on them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import symmetrize_pairs, paginate_items
from castgraph.operators.graph import CastGraph, is_valid_appearance
from castgraph.operators.joins import join_in_blocks
from castgraph.workspace import stage

PAGE_SIZE = 100


def count_titles(appearances: DataFrame) -> DataFrame:
    """Return one row with the exact distinct count ``n_titles``, including single-person casts."""
    return appearances.agg(F.count_distinct("title").alias("n_titles"))


def credits_per_membership(appearances: DataFrame) -> DataFrame:
    """Count distinct ``credits`` per person and title, so that redelivered rows count once."""
    valid = appearances.where(is_valid_appearance())
    return valid.groupBy("title", "person_id").agg(
        F.count_distinct("credit_id").alias("credits")
    )


def title_casts(appearances: DataFrame) -> DataFrame:
    """Return each title's sorted ``members`` and their credit counts.

    Episodes are first aggregated to one row per member, which bounds each array by the cast size.
    For casts too large for one row, see :func:`title_cast_pages`.
    """
    entries = F.sort_array(F.collect_list(F.struct("person_id", "credits"))).alias(
        "entries"
    )
    casts = credits_per_membership(appearances).groupBy("title").agg(entries)
    return casts.select(
        "title",
        F.col("entries.person_id").alias("members"),
        F.col("entries.credits").alias("member_credits"),
        F.size("entries").cast("bigint").alias("cast_size"),
    )


def title_cast_pages(appearances: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each title's sorted ``members``, for casts too large for one row."""
    pages = paginate_items(
        appearances.where(is_valid_appearance()), "title", "person_id", page_size
    )
    return pages.withColumnRenamed("items", "members")


def list_coappearances(memberships: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per title and pair of cast members, with ``person_a`` < ``person_b``.

    Use this only when the links themselves are the output: every pair is materialised, though
    evenly distributed across tasks. If ``memberships`` has a ``credits`` column, the value for
    ``person_b`` is returned as ``credits_b``. Each ``scope`` is treated as a separate graph.
    """
    join_keys = ["title_id", *scope]
    right_cols = [F.col("person_id").alias("person_b")]
    if "credits" in memberships.columns:
        right_cols.append(F.col("credits").alias("credits_b"))
    left = memberships.withColumnRenamed("person_id", "person_a")
    right = memberships.select(*join_keys, "cast_size", *right_cols)
    pairs = join_in_blocks(left, right, join_keys, "person_b", "cast_size")
    return pairs.where(F.col("person_a") < F.col("person_b"))


def list_links(memberships: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`list_coappearances` to one row per pair with its ``shared_titles`` count."""
    pairs = list_coappearances(memberships, scope).groupBy(
        *scope, "person_a", "person_b"
    )
    return pairs.agg(F.count("*").alias("shared_titles"))


def collaborator_pairs(appearances: DataFrame) -> DataFrame:
    """Return every ordered pair of co-stars with its counts of shared titles and credit pairs."""
    memberships = stage(credits_per_membership(appearances)).rows
    cast_sizes = memberships.groupBy("title").agg(F.count("*").alias("cast_size"))
    titles = stage(
        cast_sizes.withColumn("title_id", F.monotonically_increasing_id())
    ).rows
    pairs = list_coappearances(memberships.join(titles, "title")).groupBy(
        "person_a", "person_b"
    )
    credit_pairs = F.sum(F.col("credits") * F.col("credits_b")).alias("credit_pairs")
    return symmetrize_pairs(
        pairs.agg(F.count("*").alias("shared_titles"), credit_pairs)
    )


def adjacency_lists(graph: CastGraph) -> DataFrame:
    """Return each linked person's sorted ``neighbors`` and ``degree``."""
    edges = symmetrize_pairs(list_links(graph.linked().rows))
    return edges.groupBy(F.col("src").alias("person_id")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors"),
        F.count("*").alias("degree"),
    )


def adjacency_pages(graph: CastGraph, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each linked person's sorted ``neighbors``, for lists too large for one row."""
    edges = stage(
        symmetrize_pairs(list_links(graph.linked().rows)).select("src", "dst")
    ).rows
    return paginate_items(edges, "src", "dst", page_size).toDF(
        "person_id", "page", "neighbors"
    )


def ego_networks(graph: CastGraph, anchors: DataFrame) -> DataFrame:
    """For each ``anchor_id``, return all links among the anchor and their neighbours."""
    egos = stage(
        anchors.select("person_id", F.col("person_id").alias("anchor_id")).distinct()
    )
    ego_titles = graph.titles_of(egos.rows, egos.count).select("anchor_id", "title_id")
    neighbourhoods = stage(
        graph.casts_of(ego_titles, egos.count)
        .select("anchor_id", "person_id")
        .distinct()
    )
    members = stage(
        graph.titles_of(neighbourhoods.rows, neighbourhoods.count).drop("cast_size")
    ).rows
    sizes = stage(
        members.groupBy("anchor_id", "title_id").agg(F.count("*").alias("cast_size"))
    )
    return list_links(
        members.join(sizes.rows, ["anchor_id", "title_id"]), scope=["anchor_id"]
    )
