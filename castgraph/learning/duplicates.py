"""Entity resolution for people recorded under multiple ids.

Two ids are treated as the same person when both conditions hold:

* Their names match apart from case, whitespace, Unicode form and at most one edit, and have the
  same Roman numeral suffix. Editors use ``(I)`` and ``(II)`` to distinguish namesakes.
* They share a collaborator or a title, which is rare for different people with the same name.

Ids are never compared pairwise. Each gets *blocking keys* that combine a spelling with a
collaborator or home group, and ids that share a key are linked to the minimum id for that key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.functions.text import normalise_text, collapse_whitespace
from castgraph.operators.components import label_components, assign_group_ids
from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import CastGraph, Memberships
from castgraph.operators.homes import HomeGroups
from castgraph.operators.names import within_one_edit
from castgraph.operators.traversal import shortest_hops
from castgraph.workspace import stage

_ROMAN_SUFFIX_PATTERN = r"\(([ivxlc]+)\)\z"


def find_duplicates(graph: CastGraph, people: DataFrame) -> DataFrame:
    """Map each duplicate id to its group's minimum id (``canonical_id``) and size (``entries``)."""
    home_groups = HomeGroups(graph)
    candidates = _build_name_blocking_keys(people)
    in_group_keys = candidates.join(home_groups.rows, "person_id")
    cross_group_edges = (
        home_groups.bridges()
        .select("src", "dst", "dst_home")
        .toDF("person_id", "dst", "home")
    )
    cross_group_keys = stage(candidates.join(cross_group_edges, "person_id")).rows

    # The shared collaborator is in the home group of at least one of the two ids, or of neither.
    matches = union_by_name(
        _link_to_min_id(
            union_by_name(in_group_keys, cross_group_keys),
            in_group_keys,
            ["spelling", "home"],
        ),
        _link_to_min_id(cross_group_keys, cross_group_keys, ["spelling", "dst"]),
    )
    duplicates = assign_group_ids(
        label_components(matches).toDF("person_id", "label"), "canonical"
    )
    return duplicates.withColumnRenamed("canonical_size", "entries")


def compute_merged_distances(
    graph: CastGraph, people: DataFrame, origin: int
) -> DataFrame:
    """Return each person's ``canonical_id`` and distance after merging duplicates."""
    duplicates = stage(find_duplicates(graph, people)).rows
    canonical_id = F.coalesce("canonical_id", "person_id")
    resolved = people.join(duplicates, "person_id", "left").withColumn(
        "canonical_id", canonical_id
    )
    memberships = graph.rows.join(duplicates, "person_id", "left")
    memberships = stage(memberships.select(canonical_id.alias("person_id"), "title_id"))
    seed = resolved.where(F.col("person_id") == origin).select(
        canonical_id.alias("person_id")
    )
    distances = shortest_hops(
        Memberships(memberships.rows, memberships.count, graph.title_count), seed
    )
    return (
        resolved.join(
            distances.toDF("canonical_id", "distance"), "canonical_id", "left"
        )
        .select(
            "person_id", "person_name", "cohort", "canonical_id", "entries", "distance"
        )
        .fillna(1, ["entries"])
    )


def _build_name_blocking_keys(people: DataFrame) -> DataFrame:
    """Return ``person_id`` and ``spelling`` pairs, where similar names share a spelling."""
    normalised_name = collapse_whitespace(normalise_text(F.col("person_name"))).alias(
        "plain"
    )
    person_names = stage(people.select("person_id", normalised_name)).rows
    names = person_names.select("plain")
    fuzzy_matches = stage(
        within_one_edit(names, names.toDF("spelling")).where("spelling <= plain")
    ).rows
    numerals = [
        F.regexp_extract(column, _ROMAN_SUFFIX_PATTERN, 1)
        for column in ("plain", "spelling")
    ]
    spellings = fuzzy_matches.where(numerals[0] == numerals[1])
    blocking_keys = person_names.join(spellings, "plain").select(
        "person_id", "spelling"
    )
    shared_keys = stage(
        blocking_keys.groupBy("spelling").count().where("count > 1")
    ).rows
    return stage(blocking_keys.join(shared_keys, "spelling", "semi")).rows


def _link_to_min_id(
    candidates: DataFrame, targets: DataFrame, join_keys: list[str]
) -> DataFrame:
    min_ids = stage(targets.groupBy(*join_keys).agg(F.min("person_id").alias("b"))).rows
    return candidates.join(min_ids, join_keys).select(
        F.col("person_id").alias("a"), "b"
    )
