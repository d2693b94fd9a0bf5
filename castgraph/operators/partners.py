"""Frequent collaborators, filmography and cast similarity, and collaborator recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castgraph.operators.frames import symmetrize_pairs, union_by_name, top_per_group
from castgraph.operators.graph import CastGraph
from castgraph.operators.joins import (
    BLOCK_SIZE,
    ReusableJoinTable,
    broadcast_if_small,
    join_in_blocks,
)
from castgraph.operators.links import Links
from castgraph.operators.repeats import RepeatPairs
from castgraph.operators.shortlists import top_k_non_neighbors
from castgraph.operators.triangles import enumerate_triangles
from castgraph.workspace import stage


def top_collaborators(graph: CastGraph, k: int = 3) -> DataFrame:
    """Return each person's ``k`` most frequent co-stars, breaking ties by smallest id.

    A co-star with one shared title can only rank if they have one of the smallest ids in that
    cast, so each cast contributes ``k + 1`` candidate ids rather than all of its pairs.
    """
    links = Links(graph)
    smallest_ids = top_per_group(links.graph.rows, ["title_id"], ["person_id"], k + 1)
    title_candidates = smallest_ids.select(
        "title_id", F.col("person_id").alias("collaborator_id")
    )
    fallback = (
        links.graph.casts_of(title_candidates, per_title=k + 1)
        .where(F.col("person_id") != F.col("collaborator_id"))
        .select("person_id", "collaborator_id", F.lit(1).alias("shared_titles"))
    )
    candidates = (
        union_by_name(
            symmetrize_pairs(RepeatPairs(links).leading(k + 1)).toDF(*fallback.columns),
            fallback,
        )
        .groupBy("person_id", "collaborator_id")
        .agg(F.max("shared_titles").alias("shared_titles"))
    )
    top_k = top_per_group(
        candidates, ["person_id"], [F.desc("shared_titles"), "collaborator_id"], k
    )
    return top_k.select("person_id", "rank", "collaborator_id", "shared_titles")


def similar_filmographies(
    graph: CastGraph, min_jaccard: float = 0.5, min_titles: int = 3
) -> DataFrame:
    """Return pairs of people whose titles have a Jaccard similarity of at least ``min_jaccard``.

    Both people must have at least ``min_titles`` titles.
    """
    if min_jaccard * (2 * min_titles - 1) <= 1:
        raise ValueError(
            "With these limits a single shared title would make two people similar."
        )
    title_counts = (
        graph.rows.groupBy("person_id").count().where(F.col("count") >= min_titles)
    )
    title_counts = stage(title_counts).rows
    overlap = F.col("shared_titles")
    # Lower bound from the smallest allowed filmography; the epsilon guards against rounding errors.
    min_overlap = F.ceil(
        (F.col("count") + min_titles) * min_jaccard / (1 + min_jaccard) - 1e-6
    )
    repeats = RepeatPairs(Links(graph)).meeting(
        title_counts.withColumn("need", min_overlap)
    )
    return (
        repeats.join(title_counts.toDF("person_a", "titles_a"), "person_a")
        .join(title_counts.toDF("person_b", "titles_b"), "person_b")
        .withColumn(
            "jaccard", overlap / (F.col("titles_a") + F.col("titles_b") - overlap)
        )
        .where(F.col("jaccard") >= min_jaccard)
        .select("person_a", "person_b", "shared_titles", "jaccard")
    )


def recurring_trios(graph: CastGraph, min_titles: int = 3) -> DataFrame:
    """Return all trios of people who appear together in at least ``min_titles`` titles.

    Each pair in a trio must also meet the threshold, so only triangles of such pairs are checked.
    """
    if min_titles < 2:
        raise ValueError("A trio recurs only if it shares at least two titles.")
    title_counts = (
        graph.rows.groupBy("person_id").count().where(F.col("count") >= min_titles)
    )
    repeats = RepeatPairs(Links(graph)).meeting(
        title_counts.withColumn("need", F.lit(min_titles))
    )
    frequent_pairs = repeats.where(F.col("shared_titles") >= min_titles)
    triangles = enumerate_triangles(symmetrize_pairs(frequent_pairs))
    trios = stage(triangles.select("src", "dst", F.explode("thirds").alias("third")))
    memberships = graph.rows.select("person_id", "title_id")
    frequent_trios = (
        ReusableJoinTable(memberships.toDF("src", "title_id"), "src")
        .join(trios.rows, trios.count)
        .join(memberships.toDF("dst", "title_id"), ["dst", "title_id"], "semi")
        .join(memberships.toDF("third", "title_id"), ["third", "title_id"], "semi")
        .groupBy("src", "dst", "third")
        .agg(F.count("*").alias("shared_titles"))
        .where(F.col("shared_titles") >= min_titles)
    )
    sorted_ids = F.sort_array(F.array("src", "dst", "third"))
    person_cols = (
        sorted_ids[i].alias(f"person_{letter}") for i, letter in enumerate("abc")
    )
    return frequent_trios.select(*person_cols, "shared_titles")


def title_cast_overlap(graph: CastGraph, min_people: int = 3) -> DataFrame:
    """Return all pairs of titles sharing at least ``min_people`` people (must be two or more).

    Uses prefix filtering. A title's ``stars`` are its ``min_people - 1`` members with the most
    titles. They cannot meet the threshold alone, so candidate pairs are generated from the other
    members and shared stars are added afterwards. The most prolific people are stars in all of
    their titles, so they never generate pairs in the self-join.
    """
    if min_people < 2:
        raise ValueError("Titles must be asked to share at least two people.")
    graph = graph.where(F.col("cast_size") >= min_people)
    title_counts = graph.rows.groupBy("person_id").agg(F.count("*").alias("career"))
    memberships = stage(
        graph.titles_of(title_counts.where("career > 1")).drop("year")
    ).rows
    most_titles_first = [F.desc("career"), F.desc("person_id")]
    top_members = top_per_group(
        memberships, ["title_id"], most_titles_first, min_people - 1
    )
    stars = top_members.groupBy("title_id").agg(
        F.collect_list("person_id").alias("stars"),
        F.min(F.struct("career", "person_id", "title_id")).alias("last_star"),
    )
    memberships = memberships.join(stage(stars).rows, "title_id")
    non_stars = memberships.where(~F.array_contains("stars", F.col("person_id")))
    other_memberships = memberships.withColumnsRenamed(
        {
            name: f"other_{name}"
            for name in ("title_id", "cast_size", "stars", "last_star")
        }
    )
    common_stars = F.size(F.array_intersect("stars", "other_stars"))
    # Put the title with the greater last_star on the left: its stars can only appear in the other
    # title as stars.
    pairs = (
        join_in_blocks(
            non_stars, other_memberships, ["person_id"], "other_title_id", "career"
        )
        .where(F.col("other_last_star") < F.col("last_star"))
        .groupBy("title_id", "other_title_id", "cast_size", "other_cast_size")
        .agg((F.count("*") + F.max(common_stars)).alias("shared_people"))
        .where(F.col("shared_people") >= min_people)
    )
    titles = graph.titles.select("title_id", "title")
    other_titles = titles.toDF("other_title_id", "other")
    named_pairs = pairs.join(titles, "title_id").join(other_titles, "other_title_id")
    union_size = F.col("cast_size") + F.col("other_cast_size") - F.col("shared_people")
    return named_pairs.select(
        F.least("title", "other").alias("title_a"),
        F.greatest("title", "other").alias("title_b"),
        "shared_people",
        (F.col("shared_people") / union_size).alias("jaccard"),
    )


def suggest_collaborators(
    graph: CastGraph, k: int = 5, hub_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each person's top ``k`` non-neighbours, ranked by number of common partners.

    Partners are people who share two or more titles. A person's *hub* is their partner with the
    most partners, if that count exceeds ``hub_size``. The hub is excluded from that person's side
    of the self-join. Instead, its partners gain one if they were found through another partner;
    the rest all tie, so only those with the smallest ids can reach the top ``k``.
    """
    links = Links(graph)
    partners = (
        symmetrize_pairs(links.repeats)
        .select("src", "dst")
        .toDF("partner", "person_id")
    )
    degrees = stage(partners.groupBy("partner").agg(F.count("*").alias("circle"))).rows
    homes = broadcast_if_small(links.homes.rows, links.homes.count)
    with_homes = partners.join(homes, "person_id").withColumnRenamed(
        "home", "person_id_home"
    )
    edges = stage(with_homes.join(degrees, "partner")).rows
    neighbours = edges.withColumnsRenamed(
        {"person_id": "candidate_id", "person_id_home": "candidate_id_home"}
    )
    is_hub = F.col("circle") > hub_size
    hubs = stage(
        edges.where(is_hub)
        .groupBy("person_id")
        .agg(F.max_by("partner", F.struct("circle", "partner")).alias("partner"))
    )

    hub_edges = broadcast_if_small(hubs.rows, hubs.count)
    non_hub_edges = edges.join(hub_edges, ["person_id", "partner"], "anti")
    two_hop_paths = join_in_blocks(
        non_hub_edges, neighbours, ["partner"], "candidate_id", "circle"
    )
    candidates = (
        links.homes.strangers(two_hop_paths, "person_id", "candidate_id")
        .groupBy("person_id", "candidate_id")
        .agg(F.count("*").alias("common_partners"))
    )
    if hubs.count:
        candidates = _add_hub_neighbor_candidates(
            candidates, hubs.rows, neighbours.where(is_hub), links, k
        )
    top_k = top_per_group(
        candidates, ["person_id"], [F.desc("common_partners"), "candidate_id"], k
    )
    return top_k.select("person_id", "rank", "candidate_id", "common_partners")


def _add_hub_neighbor_candidates(
    candidates: DataFrame, hubs: DataFrame, neighbours: DataFrame, links: Links, k: int
) -> DataFrame:
    hub_increment = F.col("circle").isNotNull().cast("int")
    rank_window = Window.partitionBy("person_id").orderBy(
        F.desc("common_partners"), "candidate_id"
    )
    rescored = (
        candidates.withColumn("rank", F.row_number().over(rank_window))
        .join(hubs, "person_id", "left")
        # Counts cannot increase for a person without a hub, so their top k are final.
        .where((F.col("rank") <= k) | F.col("partner").isNotNull())
        .join(neighbours, ["partner", "candidate_id"], "left")
        .withColumn("common_partners", F.col("common_partners") + hub_increment)
    )
    fallback = top_k_non_neighbors(
        links.homes, hubs, neighbours, "partner", ["candidate_id"], k
    )
    return (
        union_by_name(rescored, fallback.withColumn("common_partners", F.lit(1)))
        .groupBy("person_id", "candidate_id")
        .agg(F.max("common_partners").alias("common_partners"))
    )
