"""Group people who appear in exactly the same large casts into equivalence classes.

Two titles with the same large cast would make every pair of its members a repeat pair. People in
the same class (*twins*) have identical links through large casts, so each class is reduced to one
representative and pairs are generated between classes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.operators.graph import CastGraph
from castgraph.operators.joins import ReusableJoinTable, broadcast_if_small
from castgraph.workspace import Stage, stage

# Sizes above which a cast counts as large and a group of twins is worth collapsing into a class.
LARGE_CAST_THRESHOLD = 64
TWIN_CLASS_THRESHOLD = 16


def in_large_cast() -> Column:
    """Return whether a membership's title has a large cast."""
    return F.col("cast_size") > LARGE_CAST_THRESHOLD


def find_twins(graph: CastGraph, scope_cols: Sequence[str]) -> Stage | None:
    """Map each ``person_id`` in a twin class to the smallest id in that class, as ``twin``.

    A class must share multiple large casts and exceed ``TWIN_CLASS_THRESHOLD`` members. Returns
    ``None`` if there is no such class.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), "title_id")) for salt in ("one", "other")
    )
    signatures = (
        graph.rows.where(in_large_cast())
        .groupBy(*scope_cols, "person_id")
        .agg(F.array(*hashes).alias("crowds"), F.count("*").alias("count"))
        .where("count > 1")
    )
    sizes = signatures.groupBy("crowds").agg(
        F.min("person_id").alias("twin"), F.count("*").alias("n")
    )
    classes = stage(sizes.where(F.col("n") > TWIN_CLASS_THRESHOLD))
    members = None
    if classes.count:
        joined = ReusableJoinTable(signatures, "crowds").join(
            classes.rows, classes.count
        )
        members = stage(joined.select(*scope_cols, "person_id", "twin"))
    classes.discard()
    return members


def with_representative(
    df: DataFrame, twins: Stage, person_col: str, output_col: str
) -> DataFrame:
    """Add each person's class representative as ``output_col``, defaulting to their own id."""
    *scope_cols, _, _ = twins.rows.columns
    representatives = broadcast_if_small(
        twins.rows.toDF(*scope_cols, person_col, output_col), twins.count
    )
    return df.join(representatives, [person_col, *scope_cols], "left").withColumn(
        output_col, F.coalesce(output_col, person_col)
    )


def get_representative_memberships(graph: CastGraph, twins: Stage) -> DataFrame:
    """Return the large-cast memberships of one representative per class."""
    memberships = with_representative(
        graph.rows.where(in_large_cast()), twins, "person_id", "twin"
    )
    return memberships.where("person_id = twin")
