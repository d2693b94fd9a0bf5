"""Compute distances by cohort and name from raw records, and compare two such results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.defaults import MAX_HOPS, ORIGIN_NAME
from castgraph.operators.cleaning import DEFAULT_RULES, CleaningRules
from castgraph.operators.graph import build_graph
from castgraph.operators.identity import (
    PERSON_KEY,
    catalogue_from_records,
    find_origin,
    lookup_seed,
)
from castgraph.operators.traversal import (
    join_to_linked_people,
    label_distances,
    shortest_hops,
    single_seed,
)


def record_distances(
    records: DataFrame,
    origin_name: str = ORIGIN_NAME,
    max_hops: int = MAX_HOPS,
    rules: CleaningRules = DEFAULT_RULES,
    origin_required: bool = False,
) -> DataFrame:
    """Return the ``cohort``, ``name`` and ``distance`` of every linked person in the records.

    If the origin has no credits after cleaning, all distances are null. Set ``origin_required``
    to raise an error instead.
    """
    people, appearances = catalogue_from_records(records, rules)
    if origin_required:
        seed = single_seed(records.sparkSession, find_origin(people, origin_name))
    else:
        seed = lookup_seed(people, origin_name)
    graph = build_graph(appearances)
    distances = join_to_linked_people(graph, shortest_hops(graph, seed, max_hops))
    labelled = label_distances(distances, people)
    return labelled.select("cohort", F.col("person_name").alias("name"), "distance")


def changed_distances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the people whose ``old_distance`` and ``new_distance`` differ.

    A missing row is treated as a null distance.
    """
    joined = old.withColumnRenamed("distance", "old_distance").join(
        new.withColumnRenamed("distance", "new_distance"), PERSON_KEY, "full"
    )
    return joined.where(~F.col("old_distance").eqNullSafe(F.col("new_distance")))
