"""Recommend collaborators and cast members using a block model of the network.

People mostly work within small communities detected in the graph (the ``troupe`` column). The
probability of working with someone is the probability of working with their community times their
share of its activity. Each community has a single ranking, so the exact top candidates come from a
few shared rankings without enumerating unconnected pairs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.learning.forecasts import CUTOFF_YEAR
from castgraph.operators.communities import merge_home_groups
from castgraph.operators.frames import number_rows, union_by_name, top_per_group
from castgraph.operators.graph import CastGraph, is_valid_appearance
from castgraph.operators.homes import HomeGroups
from castgraph.operators.joins import shuffle_partitions
from castgraph.operators.shortlists import top_k_non_neighbors, top_k_excluding
from castgraph.workspace import stage

# Default for ``community_iterations``. Two iterations give communities of a few dozen people, and
# each further iteration gives fewer, larger ones.
LABEL_PROPAGATION_ITERATIONS = 2
# Fallback community containing everyone, used to fill lists with fewer than k candidates.
_GLOBAL_COMMUNITY_ID = -1
# A title's activity weight is multiplied by this factor for each year of age.
_YEARLY_DECAY = 0.6
# Activity is summed as integers so that summation order cannot change a ranking.
_UNITS_PER_TITLE = 1_000_000

# Takes targets and people with their communities, and returns each target's top scored candidates.
_CandidateGenerator = Callable[[DataFrame, DataFrame], DataFrame]


def predict_new_collaborators(
    graph: CastGraph,
    cutoff: int = CUTOFF_YEAR,
    k: int = 10,
    community_iterations: int = LABEL_PROPAGATION_ITERATIONS,
) -> DataFrame:
    """Predict the top ``k`` new collaborators for each person linked up to ``cutoff``."""
    home_groups = HomeGroups(graph.where(F.col("year") <= cutoff))
    weight = (
        F.floor(F.pow(F.lit(_YEARLY_DECAY), cutoff - F.col("year")) * _UNITS_PER_TITLE)
        + 1
    )
    activity = home_groups.graph.rows.groupBy("person_id").agg(
        F.sum(weight).alias("activity")
    )
    people = stage(
        activity.join(
            _detect_communities(home_groups, community_iterations), "person_id"
        )
    ).rows

    def generate_candidates(targets: DataFrame, members: DataFrame) -> DataFrame:
        target_communities = members.join(targets, "person_id", "semi")
        candidates = top_k_non_neighbors(
            home_groups,
            target_communities,
            _compute_activity_shares(members),
            "troupe",
            _order_by_activity_desc(),
            k,
        )
        return candidates.withColumn("score", F.col("share"))

    return _recommend(people.select("person_id"), people, generate_candidates, k)


def recommend_cast(
    graph: CastGraph,
    titles: DataFrame,
    k: int = 10,
    community_iterations: int = LABEL_PROPAGATION_ITERATIONS,
) -> DataFrame:
    """Recommend the top ``k`` people for each given ``title``, excluding its existing cast."""
    activity = graph.rows.groupBy("person_id").agg(F.count("*").alias("activity"))
    people = stage(
        activity.join(
            _detect_communities(HomeGroups(graph), community_iterations),
            "person_id",
            "left",
        )
    ).rows
    target_titles = stage(
        graph.titles.join(titles, "title", "semi").select("title_id", "title")
    ).rows
    existing_cast = graph.rows.select(
        "title_id", F.col("person_id").alias("candidate_id")
    )

    def generate_candidates(targets: DataFrame, members: DataFrame) -> DataFrame:
        members = members.where(F.col("troupe").isNotNull())
        affinities = stage(
            graph.casts_of(targets)
            .join(members, "person_id")
            .groupBy("title_id", "troupe")
            .agg((F.count("*") / F.max("cast_size")).alias("affinity"))
        )
        ranked = number_rows(
            _compute_activity_shares(members),
            _order_by_activity_desc(),
            "position",
            by=["troupe"],
        )
        return top_k_excluding(
            affinities.rows,
            stage(ranked).rows,
            reader="title_id",
            ranking=["troupe"],
            barred=existing_cast,
            k=k,
        ).withColumn("score", F.col("affinity") * F.col("share"))

    top_k = _recommend(
        target_titles.select("title_id"), people, generate_candidates, k
    ).join(target_titles, "title_id")
    return top_k.select(
        "title", "rank", F.col("candidate_id").alias("person_id"), "score"
    )


def hold_out_newest_members(
    appearances: DataFrame, min_cast_size: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split memberships into training and holdout sets for evaluating :func:`recommend_cast`.

    The most recently added member of each title with at least ``min_cast_size`` people is held out.
    """
    valid_appearances = appearances.where(is_valid_appearance())
    memberships = stage(
        valid_appearances.groupBy("title", "person_id").agg(
            F.min("credit_id").alias("entry")
        )
    ).rows
    casts = memberships.groupBy("title").agg(
        F.max_by("person_id", "entry").alias("person_id"),
        F.count("*").alias("cast_size"),
    )
    holdout = stage(
        casts.where(F.col("cast_size") >= min_cast_size).drop("cast_size")
    ).rows
    return memberships.join(holdout, holdout.columns, "anti").drop("entry"), holdout


def _detect_communities(home_groups: HomeGroups, iterations: int) -> DataFrame:
    labelled, _ = merge_home_groups(home_groups, iterations)
    return labelled.select("person_id", F.col("label").alias("troupe"))


def _compute_activity_shares(members: DataFrame) -> DataFrame:
    """Return each member as a ``candidate_id`` with their ``share`` of community activity."""
    totals = stage(members.groupBy("troupe").agg(F.sum("activity").alias("total"))).rows
    return members.join(totals, "troupe").select(
        "troupe",
        F.col("person_id").alias("candidate_id"),
        (F.col("activity") / F.col("total")).alias("share"),
    )


def _order_by_activity_desc() -> list[Column]:
    return [F.desc("share"), F.asc("candidate_id")]


def _recommend(
    targets: DataFrame,
    people: DataFrame,
    generate_candidates: _CandidateGenerator,
    k: int,
) -> DataFrame:
    """Return the top ``k`` candidates per target, falling back to the global ranking.

    Candidates from a target's own communities score above 1, so they rank first.
    """
    (target_col,) = targets.columns
    candidates = generate_candidates(targets, people).withColumn(
        "score", F.col("score") + 1
    )
    filled_targets = candidates.groupBy(target_col).count().where(F.col("count") >= k)
    fallback_targets = stage(targets.join(filled_targets, target_col, "anti"))
    if fallback_targets.count:
        global_members = stage(
            people.withColumn("troupe", F.lit(_GLOBAL_COMMUNITY_ID))
        ).rows
        candidates = union_by_name(
            candidates, generate_candidates(fallback_targets.rows, global_members)
        )
    # Repartition by target once for both deduplication and ranking.
    candidates = candidates.repartition(
        shuffle_partitions(targets.sparkSession), target_col
    )
    scored = candidates.groupBy(target_col, "candidate_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_per_group(scored, [target_col], [F.desc("score"), "candidate_id"], k)
    return top_k.select(target_col, "rank", "candidate_id", "score")
