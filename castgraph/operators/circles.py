"""Exact neighbor sums for iterative graph algorithms.

As in :mod:`castgraph.operators.links`, values are summed per title and then corrected for
overcounting. Here both steps use precomputed message routes (see
:mod:`castgraph.operators.districts`), so the graph is shuffled only once for any number of sums.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.districts import (
    District,
    Districts,
    Zoning,
    channel,
    title_wires,
)
from castgraph.operators.frames import symmetrize_pairs, number_rows, union_by_name
from castgraph.operators.joins import broadcast_if_small
from castgraph.operators.links import Links
from castgraph.operators.packets import sums
from castgraph.operators.twins import with_representative

_PERSON, _CLASS = 1, 2


def partition_neighborhoods(
    links: Links, attributes: DataFrame, columns: int
) -> Districts:
    """Partition linked people for sums of ``columns`` values each. Missing ``attributes`` are 0."""
    title_routes = title_wires(links.graph.rows).withColumn("weight", F.lit(1))
    corrections = symmetrize_pairs(links.recounted_people).selectExpr(
        "src", "dst", "-surplus AS weight"
    )
    if links.twins:
        self_surplus = links.twins.rows.join(
            links.class_surplus.where("src = twin"), "twin"
        )
        corrections = corrections.union(
            self_surplus.select("person_id", "person_id", "surplus")
        )
    corrections = corrections.select(
        F.col("dst").alias("person_id"), *channel(corrections, "src", _PERSON), "weight"
    )

    attribute_cols = attributes.drop("person_id").columns
    people = (
        union_by_name(links.graph.rows, corrections, attributes)
        .groupBy("person_id")
        .agg(
            F.max("title_id").alias("group"),
            (F.count("*") + F.count("title_id")).alias("load"),
            F.count("title_id").alias("titles"),
            (F.count("weight") > 0).alias("repeats"),
            *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in attribute_cols),
        )
    )
    partitioner = Zoning(
        _with_classes(people.where("titles > 0"), links), value_bytes=8 * columns
    )
    people = partitioner.people.rows
    sender_routes = people.where("repeats").select(
        "person_id", *channel(people, "person_id", _PERSON)
    )
    routes = union_by_name(
        title_routes.withColumn("for_class", F.lit(False)),
        corrections.withColumn("receives", F.lit(True)),
        sender_routes.withColumn("sends", F.lit(True)),
        *_build_twin_routes(partitioner, links),
    )
    groups = broadcast_if_small(
        people.select("person_id", "group"), partitioner.people.count
    )
    routes = routes.fillna({"weight": 0, "for_class": False}).join(groups, "person_id")
    return Districts(partitioner, routes, sums)


def sum_over_neighbors(partition: District, own: np.ndarray | float) -> np.ndarray:
    """Sum the values sent by each person's neighbors, excluding the person's ``own`` values."""
    routes = partition.receives
    weighted = partition.heard * routes.weight[:, None]
    class_ids, class_indices = np.unique(partition.twins, return_inverse=True)
    targets = np.where(
        routes.for_class, partition.size + class_indices[routes.person], routes.person
    )
    totals = sums(weighted, targets, partition.size + len(class_ids))
    received = totals[: partition.size] + totals[partition.size + class_indices]
    return received - own * partition.titles[:, None]


def _with_classes(people: DataFrame, links: Links) -> DataFrame:
    """Add ``twins``: the 1-based id of the person's twin class, or 0 if they have none."""
    if not links.twins:
        return people.withColumn("twins", F.lit(0))
    representatives = links.twins.rows.where("person_id = twin").select("twin")
    members = links.twins.rows.join(
        number_rows(representatives, ["twin"], "twins"), "twin"
    )
    return people.join(members.drop("twin"), "person_id", "left").fillna(0, ["twins"])


def _build_twin_routes(partitioner: Zoning, links: Links) -> list[DataFrame]:
    """Route large-cast overcount corrections to one receiver per twin class and partition."""
    if not links.twins:
        return []
    people = with_representative(
        partitioner.place(partitioner.people.rows), links.twins, "person_id", "twin"
    )
    senders = people.join(links.class_surplus, "twin", "semi")
    receivers = people.groupBy("part", "twin").agg(
        F.min("person_id").alias("person_id"), (F.max("twins") > 0).alias("for_class")
    )
    corrections = receivers.join(links.class_surplus, "twin").withColumn(
        "weight", -F.col("surplus")
    )
    corrections = corrections.select(
        "person_id", *channel(corrections, "src", _CLASS), "weight", "for_class"
    )
    return [
        senders.select(
            "person_id", *channel(senders, "twin", _CLASS), F.lit(True).alias("sends")
        ),
        corrections.withColumn("receives", F.lit(True)),
    ]
