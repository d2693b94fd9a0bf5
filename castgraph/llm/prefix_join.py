"""Prefix-filtered set similarity join that avoids materialising all candidate pairs of a group.

Each prefix shingle is assigned a *leader*: of the sets with that shingle in their prefix, the one
with the fewest unshared shingles. Sets are grouped by the leaders of their prefix shingles, so a
set is shuffled once per leader, usually once, rather than once per shingle. A large group is split
into blocks of bounded size, and each pair of blocks forms a *tile*. A candidate pair belongs to
exactly one tile, in the group that owns its first common shingle.

The functions take ``sets`` with a unique ``node``, its ``size``, its number of ``copies``, and its
sorted shared ``shingles``.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.llm.arrays import from_list_array
from castgraph.llm.prefix_index import PrefixIndex
from castgraph.llm.shingle_sets import Similarity
from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.operators.joins import ReusableJoinTable, shuffle_partitions
from castgraph.tasks import ship_package
from castgraph.workspace import Stage

# Approximate maximum shingles per block; blocks shrink if needed to keep all tasks busy. The
# minimum weight per set also bounds the number of pairs in a tile.
BLOCK_SHINGLES = 1 << 18
_LEAST_WEIGHT = 512

_Links = Iterator[tuple[int, np.ndarray, np.ndarray]]


def find_similar_pairs(sets: Stage, similarity: Similarity) -> DataFrame:
    """Return each similar pair once, as nodes ``a`` and ``b`` and their ``overlap``."""
    memberships = _seats(sets.rows, similarity).withColumn("settled", F.lit(False))
    return _map_tiles(
        sets, memberships, similarity, _links_to_pairs, "a LONG, b LONG, overlap LONG"
    )


def counted_links(sets: Stage, similarity: Similarity) -> DataFrame:
    """Return edges ``(a, b)`` that preserve the connected components, one row per set and tile.

    Summing ``links`` by ``a`` gives the total ``copies`` of all other sets similar to ``a``.
    """
    memberships = _seats(sets.rows, similarity).withColumn("settled", F.lit(False))
    return _map_tiles(
        sets,
        memberships,
        similarity,
        _links_to_star_edges,
        "a LONG, b LONG, links LONG",
    )


def spanning_links(sets: Stage, similarity: Similarity) -> DataFrame:
    """Return edges ``(a, b)`` that preserve the connected components, using far fewer comparisons.

    Each set is first compared with its leader. Sets that match it are already connected and are not
    compared with each other, so a group of near-duplicates takes linear time.
    """
    memberships = (
        _seats(sets.rows, similarity).where("node != leader").join(sets.rows, "node")
    )
    leaders = sets.rows.selectExpr(
        "node AS leader", "size AS its_size", "shingles AS its_shingles"
    )
    overlap = F.size(F.array_intersect("shingles", "its_shingles"))
    min_overlap = _ceil_fraction(
        similarity.share_of_both, F.col("size") + F.col("its_size")
    )
    # Never broadcast these rows: they are wide, so the row count does not bound their size.
    with_leaders = ReusableJoinTable(
        materialise_and_free_shuffles(memberships).rows, "leader"
    ).join_salted(leaders)
    memberships = materialise_and_free_shuffles(
        with_leaders.select(
            "leader", "node", "weight", "led", (overlap >= min_overlap).alias("settled")
        )
    ).rows
    tile_edges = _map_tiles(
        sets,
        memberships,
        similarity,
        _links_to_star_edges,
        "a LONG, b LONG, links LONG",
    )
    return tile_edges.select("a", "b").union(
        memberships.where("settled").select("node", "leader")
    )


def _seats(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return group memberships: one row per ``leader`` and member ``node``.

    The ``led`` column lists the node's prefix shingles that are assigned to that leader.
    """
    n_shared = F.size("shingles")
    prefix_length = (
        n_shared - _ceil_fraction(similarity.share_of_each, F.col("size")) + 1
    )
    postings = sets.select(
        "node",
        "size",
        n_shared.alias("shared"),
        F.posexplode(F.slice("shingles", 1, prefix_length.cast("int"))).alias(
            "place", "shingle"
        ),
    )
    # In the smaller set of a pair, the first common shingle falls within an even shorter prefix.
    n_remaining = F.col("shared") - F.col("place")
    in_short_prefix = n_remaining >= _ceil_fraction(
        similarity.share_of_both, 2 * F.col("size")
    )
    leader = F.min(F.struct(F.col("size") - F.col("shared"), "node"))["node"]
    leaders = materialise_and_free_shuffles(
        postings.groupBy("shingle")
        .agg(
            leader.alias("leader"),
            (F.bool_or(in_short_prefix) & (F.count("*") > 1)).alias("joins"),
        )
        .where("joins")
        .drop("joins")
    )
    return (
        ReusableJoinTable(postings.select("node", "shared", "shingle"), "shingle")
        .join(leaders.rows, leaders.count)
        .groupBy(
            "leader", "node", F.greatest("shared", F.lit(_LEAST_WEIGHT)).alias("weight")
        )
        .agg(F.collect_list("shingle").alias("led"))
    )


def _map_tiles(
    sets: Stage,
    memberships: DataFrame,
    similarity: Similarity,
    build_output: Callable[[pa.Table, _Links], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``build_output`` to each tile's links, skipping pairs of two ``settled`` members."""
    ship_package()
    n_partitions = shuffle_partitions(memberships.sparkSession)
    staged = materialise_and_free_shuffles(memberships, weight=F.sum("weight"))
    weight_per_partition = (staged.metrics["weight"] or 0) // n_partitions
    memberships = staged.rows
    block_weight = min(max(weight_per_partition, BLOCK_SHINGLES // 8), BLOCK_SHINGLES)

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight
        )

    matches_leader = F.col("settled")
    groups = materialise_and_free_shuffles(
        memberships.groupBy("leader")
        .agg(
            count_blocks(~matches_leader).alias("n_open"),
            count_blocks(matches_leader).alias("n_settled"),
        )
        .where("n_open > 0")
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    node_hash = F.xxhash64("node")
    block = F.when(matches_leader, n_open + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_open)
    )
    last_paired_block = F.when(matches_leader, n_open).otherwise(n_open + n_settled) - 1
    replicated = (
        ReusableJoinTable(memberships, "leader")
        .join(groups.rows, groups.count)
        .join(sets.rows.hint("merge"), "node")
        .withColumn("block", block)
        .withColumn("met", F.explode(F.sequence(F.lit(0), last_paired_block)))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        return build_output(tile, _find_tile_links(tile, similarity))

    # Assign each group's tiles to partitions round-robin, so large groups do not cause skew.
    partition_id = F.expr(
        f"int(pmod(hash(leader) + high * (high + 1) div 2 + low, {n_partitions})) AS task"
    )
    tile_keys = ["leader", "low", "high"]
    return (
        replicated.select(
            partition_id,
            *tile_keys,
            "block",
            "node",
            "size",
            "copies",
            "led",
            "shingles",
        )
        .repartitionById(n_partitions, "task")
        .groupBy("task", *tile_keys)
        .applyInArrow(process_tile, schema)
    )


def _find_tile_links(tile: pa.Table, similarity: Similarity) -> _Links:
    """Yield each probe row of a tile, the earlier rows that it matches, and their overlaps."""
    shingles, offsets = from_list_array(tile["shingles"].combine_chunks())
    owned_shingles, _ = from_list_array(tile["led"].combine_chunks())
    index = PrefixIndex(
        shingles, offsets, tile["size"].to_numpy(), owned_shingles, similarity
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    first_probe = (
        1 if low == high else int(np.searchsorted(tile["block"].to_numpy(), high))
    )
    for probe in range(first_probe, len(tile)):
        yield probe, *index.links(probe, probe if low == high else first_probe)


def _links_to_pairs(tile: pa.Table, links: _Links) -> pa.Table:
    nodes = tile["node"].to_numpy()
    parts = [np.empty((3, 0), np.int64)]
    parts += [
        np.broadcast_arrays(nodes[row], nodes[neighbours], overlaps)
        for row, neighbours, overlaps in links
    ]
    return pa.table(list(np.concatenate(parts, axis=1)), names=["a", "b", "overlap"])


def _links_to_star_edges(tile: pa.Table, links: _Links) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for row, neighbours, _ in links:
        link_counts[row] += copies[neighbours].sum()
        link_counts[neighbours] += copies[row]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[roots[neighbours]] = True
        roots[merge_mask[roots]] = roots[row]
    return pa.table({"a": nodes, "b": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _ceil_fraction(share: Fraction, size: Column) -> Column:
    return F.ceil(size * share.numerator / share.denominator)
