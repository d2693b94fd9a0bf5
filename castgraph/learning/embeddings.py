"""Low-dimensional node embeddings that place collaborators near each other.

Each person starts with a random vector, which is iteratively replaced by the centroid of the people
in their titles. A small number of iterations preserves local structure and smooths out noise
(Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.districts import Zoning, close_groups
from castgraph.operators.graph import CastGraph
from castgraph.operators.packets import sums
from castgraph.tasks import ship_package
from castgraph.workspace import stage

_CLUSTERING_ITERATIONS = 1


def embed_people(graph: CastGraph, dimensions: int = 32, steps: int = 2) -> DataFrame:
    """Compute a unit-length ``embedding`` per linked person. Deterministic for a given graph.

    Collaborators are co-located in one graph partition (district), so person vectors stay local to
    its task. Only one vector per title and partition is shuffled, instead of one per membership.
    """
    if steps < 1:
        raise ValueError("An embedding takes at least one step.")
    ship_package()
    linked = graph.linked()
    axes = [f"x{axis}" for axis in range(dimensions)]
    with linked.pinned():
        partitioner = Zoning(
            close_groups(linked, _CLUSTERING_ITERATIONS), value_bytes=8 * dimensions
        )
        memberships = linked.titles_of(
            partitioner.place(partitioner.people.rows), partitioner.people.count
        )
        memberships = stage(
            memberships.select("part", "person_id", "title_id", "cast_size")
        ).rows
    # Initial vectors are derived from ids, so shuffle the ids if a cast is no larger than a vector.
    is_small_cast = F.col("cast_size") <= dimensions
    routing_table = memberships.groupBy("title_id").agg(
        F.collect_set("part").alias("parts"),
        F.max("cast_size").alias("cast_size"),
        F.sort_array(F.collect_list(F.when(is_small_cast, F.col("person_id")))).alias(
            "members"
        ),
    )

    def sum_and_replicate(titles: DataFrame) -> DataFrame:
        totals = titles.groupBy("title_id").agg(
            *(F.sum(axis).alias(axis) for axis in axes)
        )
        replicas = routing_table.join(totals.hint("merge"), "title_id", "left")
        replicas = replicas.withColumn("part", F.explode("parts")).drop("parts")
        return replicas.repartition(2 * partitioner.count, "part")

    def apply_per_partition(
        titles: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        aliased = memberships.selectExpr(
            "part AS district", "person_id", "title_id AS seat"
        )
        grouped = aliased.repartition(2 * partitioner.count, "district").groupBy(
            "district"
        )
        cogrouped = grouped.cogroup(titles.drop("members").groupBy("part"))
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right, axes), schema
        )

    init_exprs = (f"{_start('person_id', axis)} AS {axis}" for axis in axes)
    small_cast_exprs = {
        axis: F.expr(
            f"nvl({axis}, aggregate(members, 0D, (x, id) -> x + {_start('id', axis)}))"
        )
        for axis in axes
    }
    titles = sum_and_replicate(
        linked.rows.where(~is_small_cast).selectExpr("title_id", *init_exprs)
    )
    titles = titles.withColumns(small_cast_exprs)
    title_schema = ", ".join(["title_id BIGINT", *(f"{axis} DOUBLE" for axis in axes)])
    for _ in range(steps - 1):
        titles = sum_and_replicate(
            apply_per_partition(titles, _sum_title_vectors, title_schema)
        )
    id_type = memberships.schema["person_id"].dataType.simpleString()
    return apply_per_partition(
        titles, _compute_embeddings, f"person_id {id_type}, embedding ARRAY<DOUBLE>"
    )


def _start(id_expr: str, axis: str) -> str:
    return f"xxhash64({id_expr}, '{axis}') / pow(2, 63)"


def _sum_title_vectors(seats: pa.Table, titles: pa.Table, axes: list[str]) -> pa.Table:
    person_idx, title_idx, vectors = _compute_centroids(seats, titles, axes)
    totals = sums(vectors[person_idx], title_idx, len(titles))
    return pa.table(
        {"title_id": titles["title_id"], **dict(zip(axes, totals.T, strict=True))}
    )


def _compute_embeddings(seats: pa.Table, titles: pa.Table, axes: list[str]) -> pa.Table:
    _, _, vectors = _compute_centroids(seats, titles, axes)
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(axes)
    embeddings = pa.ListArray.from_arrays(offsets, vectors.ravel())
    return pa.table({"person_id": seats["person_id"].unique(), "embedding": embeddings})


def _compute_centroids(
    seats: pa.Table, titles: pa.Table, axes: list[str]
) -> tuple[np.ndarray, ...]:
    """Compute each person's vector as the normalised, weighted centroid of their title vectors.

    Returns the person and title index of each membership in ``seats``, followed by the vectors.
    """
    person_ids = seats["person_id"].unique()
    person_idx = pc.index_in(seats["person_id"], person_ids).to_numpy()
    title_idx = pc.index_in(seats["seat"], titles["title_id"]).to_numpy()
    # Give more weight to titles with more collaborators.
    weights = np.sqrt(titles["cast_size"].to_numpy() - 1)
    weighted_vectors = (
        _l2_normalise(np.stack([titles[axis].to_numpy() for axis in axes], axis=1))
        * weights[:, None]
    )
    return (
        person_idx,
        title_idx,
        _l2_normalise(sums(weighted_vectors[title_idx], person_idx, len(person_ids))),
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
