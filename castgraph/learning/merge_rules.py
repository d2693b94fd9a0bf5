"""Evaluate entity resolution rules for same-name entries against labelled pairs.

Each person's titles are split alternately between two *entries*, giving a positive pair that a rule
should merge. Entries with the same name but different suffixes, such as (I) and (II), belong to
different people and give negative pairs that it should keep separate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import build_grid, number_rows, union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.joins import (
    ReusableJoinTable,
    broadcast_if_small,
    join_in_blocks,
    shuffle_partitions,
)
from castgraph.workspace import Stage, stage

_NUMBERED_NAME_PATTERN = r"(?s)\A(.*)\(([IVXLC]+)\)\z"
_PAIR_COLUMNS = ["one", "other"]
# Initial search depth in members per cast, and the factor by which it grows on each pass.
_DEPTH_STEP = 32
# Pairs whose total cast size is at most this are compared by intersecting full member lists.
_MAX_LIST_COMPARISON_COST = 4096


def score_merge_rules(
    graph: CastGraph, people: DataFrame, most_common: int = 5
) -> DataFrame:
    """Compute the true and false merge counts, precision and recall of each rule.

    A rule merges entries with at least ``min_common`` common collaborators, a threshold ranging
    from 0 to ``most_common``. With ``disjoint_titles``, the entries must also share no title.
    """
    memberships = _build_entry_memberships(graph, people)
    pairs = stage(_build_labelled_pairs(memberships, people))
    is_small = F.col("cost") <= _MAX_LIST_COMPARISON_COST
    comparisons = [
        _compare_lists(graph, memberships, pairs.rows.where(is_small), pairs.count)
    ]
    large_pairs = stage(pairs.rows.where(~is_small).drop("cost"))
    if large_pairs.count:
        comparisons.append(
            _compare_by_search(graph, memberships, large_pairs, most_common)
        )
    pair_counts = (
        union_by_name(*comparisons)
        .groupBy(
            F.expr("one.person_id = other.person_id AS same"), "common", "together"
        )
        .count()
    )
    rule_grid = {"min_common": range(most_common + 1), "disjoint_titles": [False, True]}
    for name, values in rule_grid.items():
        pair_counts = pair_counts.withColumn(name, F.explode(F.lit(list(values))))
    is_merged = F.expr("common >= min_common AND NOT (disjoint_titles AND together)")
    true_positives, false_positives, actual_positives = (
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in (
            is_merged & F.col("same"),
            is_merged & ~F.col("same"),
            F.col("same"),
        )
    )
    per_rule = union_by_name(build_grid(graph.spark, **rule_grid), pair_counts).groupBy(
        *rule_grid
    )
    return per_rule.agg(
        true_positives.alias("true_merges"),
        false_positives.alias("false_merges"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        F.try_divide(true_positives, actual_positives).alias("recall"),
    )


def _build_entry_memberships(graph: CastGraph, people: DataFrame) -> DataFrame:
    """Return ``title_id`` and ``cast_size`` rows per ``entry``, a (person_id, half) struct."""
    casts = graph.casts_of(graph.titles.select("title_id", "title"))
    numbered = number_rows(
        casts.join(people, "person_id", "semi"), ["title"], "n", ["person_id"]
    )
    entry = F.struct("person_id", (F.col("n") % 2).alias("half")).alias("entry")
    return stage(numbered.select(entry, "title_id", "cast_size")).rows


def _build_labelled_pairs(memberships: DataFrame, people: DataFrame) -> DataFrame:
    """Build the pairs to score, with ``one`` as the entry with the smaller total cast size.

    ``titles`` is the title count of ``other``, and ``cost`` is the total cast size of both entries.
    """
    aggregates = F.sum("cast_size").alias("cost"), F.count("*").alias("titles")
    sizes = memberships.groupBy("entry").agg(*aggregates)
    entries = stage(
        sizes.select("entry.person_id", F.struct("cost", "entry", "titles").alias("a"))
    )
    base_name, suffix = (
        F.regexp_extract("person_name", _NUMBERED_NAME_PATTERN, group)
        for group in (1, 2)
    )
    names = people.select(
        "person_id", base_name.alias("stem"), suffix.alias("mark")
    ).where("mark != ''")
    suffixed = entries.rows.join(names, "person_id").drop("person_id")
    suffixed = stage(suffixed.join(suffixed.groupBy("stem").count(), "stem")).rows
    suffixed_right = suffixed.withColumnsRenamed({"a": "b", "mark": "other_mark"})
    negative_pairs = join_in_blocks(
        suffixed, suffixed_right, ["stem"], "b", "count"
    ).where("mark != other_mark")
    positive_pairs = entries.rows.join(
        entries.rows.withColumnRenamed("a", "b"), "person_id"
    )
    ordered_pairs = union_by_name(positive_pairs, negative_pairs).where("a < b")
    return ordered_pairs.selectExpr(
        "a.entry AS one",
        "b.entry AS other",
        "b.titles AS titles",
        "a.cost + b.cost AS cost",
    )


def _compare_lists(
    graph: CastGraph, memberships: DataFrame, pairs: DataFrame, num_pairs: int
) -> DataFrame:
    """Count each pair's ``common`` collaborators and set ``together`` if it shares a title."""
    small_cast_rows = graph.rows.where(F.col("cast_size") <= _MAX_LIST_COMPARISON_COST)
    casts = small_cast_rows.groupBy("title_id").agg(
        F.collect_list("person_id").alias("members")
    )
    pair_entries = pairs.select(
        *_PAIR_COLUMNS, F.posexplode(F.array(*_PAIR_COLUMNS)).alias("end", "entry")
    )
    pair_casts = memberships.join(
        broadcast_if_small(pair_entries, 4 * num_pairs), "entry"
    ).join(casts, "title_id")
    titles, members = (
        [F.collect_list(F.when(F.col("end") == side, F.col(name))) for side in (0, 1)]
        for name in ("title_id", "members")
    )
    shared_members = F.array_intersect(*map(F.flatten, members))
    pair_person_ids = F.array("one.person_id", "other.person_id")
    # Repartition before aggregating so that no task has to sort all the casts its join emits.
    repartitioned = pair_casts.repartition(
        shuffle_partitions(graph.spark), *_PAIR_COLUMNS
    )
    return repartitioned.groupBy(*_PAIR_COLUMNS).agg(
        F.size(F.array_except(shared_members, pair_person_ids)).alias("common"),
        F.arrays_overlap(*titles).alias("together"),
    )


def _compare_by_search(
    graph: CastGraph, memberships: DataFrame, pairs: Stage, threshold: int
) -> DataFrame:
    """Compare pairs like :func:`_compare_lists`, but for casts and careers of any size.

    Counting may stop early once it reaches ``threshold``.
    """
    pair_entries = pairs.rows.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("entry"))
    memberships = stage(
        memberships.join(
            broadcast_if_small(pair_entries, 2 * pairs.count), "entry", "semi"
        )
    ).rows
    titles_by_entry = ReusableJoinTable(
        memberships.selectExpr("entry AS one", "title_id"), "one"
    )
    shared_title_pairs = (
        titles_by_entry.join(pairs.rows, pairs.count)
        .join(
            memberships.selectExpr("entry AS other", "title_id"),
            ["other", "title_id"],
            "semi",
        )
        .select(*_PAIR_COLUMNS, F.lit(True).alias("together"))
    )
    return (
        union_by_name(
            _count_common_collaborators(graph, memberships, pairs, threshold),
            shared_title_pairs,
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.max("common").alias("common"), (F.count("together") > 0).alias("together")
        )
    )


def _count_common_collaborators(
    graph: CastGraph, memberships: DataFrame, pairs: Stage, threshold: int
) -> DataFrame:
    """Return counts whose maximum ``common`` per pair is either exact or at least ``threshold``.

    Large casts are searched at increasing depth until the threshold is reached. Each candidate is
    checked through their own titles or the other entry's, whichever are fewer.
    """
    title_counts = stage(
        graph.rows.groupBy("person_id").agg(F.count("*").alias("career"))
    )
    hash_position = F.pmod(
        F.xxhash64("person_id", "title_id"), F.col("cast_size")
    ).alias("place")
    members = (
        graph.titles_of(title_counts.rows, title_counts.count)
        .select("*", hash_position)
        .drop("year")
    )
    members = stage(members, largest=F.max("cast_size"))
    left_titles, right_titles = (
        memberships.selectExpr(f"entry AS {side}", "title_id") for side in _PAIR_COLUMNS
    )
    counts, depth = [], 0
    while not counts or (pairs.count and depth < members.metrics["largest"]):
        depth = max(depth, 1) * _DEPTH_STEP
        pair_titles = stage(
            ReusableJoinTable(left_titles, "one").join(pairs.rows, pairs.count)
        )
        candidates = stage(
            ReusableJoinTable(pair_titles.rows, "title_id")
            .join(members.rows.where(F.col("place") < depth), members.count)
            .where("person_id NOT IN (one.person_id, other.person_id)")
            .select(*_PAIR_COLUMNS, "titles", "person_id", "career")
            .distinct()
        )
        matches_by_career = graph.titles_of(
            candidates.rows.where("career <= titles"), candidates.count
        ).join(
            broadcast_if_small(right_titles, graph.size), ["other", "title_id"], "semi"
        )
        matches_by_entry = (
            ReusableJoinTable(right_titles, "other")
            .join(candidates.rows.where("career > titles"), candidates.count)
            .join(
                broadcast_if_small(graph.rows, graph.size),
                ["person_id", "title_id"],
                "semi",
            )
        )
        matches_per_pair = union_by_name(
            pairs.rows, matches_by_career, matches_by_entry
        ).groupBy(*_PAIR_COLUMNS, "titles")
        counts.append(
            stage(
                matches_per_pair.agg(F.count_distinct("person_id").alias("common"))
            ).rows
        )
        pairs = stage(counts[-1].where(F.col("common") < threshold).drop("common"))
        pair_titles.discard()
        candidates.discard()
    return union_by_name(*counts)
