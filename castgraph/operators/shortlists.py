"""Filtered top-k queries over shared rankings, without joining every reader to every entry."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import number_rows, union_by_name, top_per_group
from castgraph.operators.homes import HomeGroups
from castgraph.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    shuffle_partitions,
)
from castgraph.workspace import stage

_GROWTH_FACTOR = 4
# Number of entries in a ranking's prefix per requested result.
_HEAD_DEPTH = 8
# Maximum number of excluded candidates stored in one reader's row.
MAX_LIST_SIZE = 900


def top_k_allowed(
    readers: DataFrame,
    rankings: DataFrame,
    reader: str,
    ranking: Sequence[str],
    filter_allowed: Callable[[DataFrame], DataFrame],
    k: int,
) -> DataFrame:
    """Return the top ``k`` entries that pass ``filter_allowed`` for each reader and ranking.

    ``readers`` has one row per ``reader`` and ranking, with the ``ranking`` columns as join key.
    ``rankings`` orders its entries by a 1-based ``position``. Rankings are scanned in growing
    batches, and a reader continues until they have ``k`` entries or the ranking is exhausted, so
    the result is exact.
    """
    key = [reader, *ranking]
    num_partitions = shuffle_partitions(readers.sparkSession)
    pending = readers.withColumn("_missing", F.lit(k))
    results = []
    start, stop = 0, _GROWTH_FACTOR * k
    while True:
        entries = rankings.where(F.col("position").between(start + 1, stop))
        candidates = filter_allowed(
            pending.repartition(num_partitions, reader).join(entries, list(ranking))
        )
        top_entries = top_per_group(candidates, key, ["position"], k)
        results.append(
            stage(top_entries.where("rank <= _missing").drop("rank", "_missing")).rows
        )

        match_counts = results[-1].groupBy(*key).agg(F.count("*").alias("_taken"))
        incomplete = stage(
            pending.join(
                rankings.where(F.col("position") == stop + 1), list(ranking), "semi"
            )
            .join(match_counts, key, "left")
            .withColumn("_missing", F.col("_missing") - F.coalesce("_taken", F.lit(0)))
            .where("_missing > 0")
            .drop("_taken")
        )
        if not incomplete.count:
            return union_by_name(*results)
        pending = incomplete.rows
        start = stop
        stop = stop * _GROWTH_FACTOR


def top_k_excluding(
    readers: DataFrame,
    rankings: DataFrame,
    reader: str,
    ranking: Sequence[str],
    barred: DataFrame,
    k: int,
    suits: Callable[[Column], Column] = lambda entry: F.lit(True),
) -> DataFrame:
    """Return each reader's top ``k`` entries that satisfy ``suits`` and are not in ``barred``.

    ``barred`` lists the excluded ``candidate_id`` values per ``reader`` and, optionally, ranking.
    Each ranking's prefix is joined as a single array, so skipped entries are never shuffled.
    Readers fall back to :func:`top_k_allowed` only if the prefix yields too few entries or their
    exclusion list is too large for one row.
    """
    exclusion_key = barred.drop("candidate_id").columns
    prefix_size = _HEAD_DEPTH * k
    entry = F.struct("position", *rankings.drop("position", *ranking).columns)
    prefix_entries = rankings.where(F.col("position") <= prefix_size)
    prefixes = stage(
        prefix_entries.groupBy(*ranking).agg(
            F.sort_array(F.collect_list(entry)).alias("_head")
        ),
        entries=F.sum(F.size("_head")),
    )
    exclusions = barred
    if fits_broadcast(readers.sparkSession, prefixes.metrics["entries"] or 0):
        exclusions = barred.join(F.broadcast(prefix_entries), "candidate_id", "semi")
    capped = top_per_group(
        exclusions, exclusion_key, ["candidate_id"], MAX_LIST_SIZE + 1
    )
    exclusion_lists = capped.groupBy(*exclusion_key).agg(
        F.collect_list("candidate_id").alias("_barred")
    )

    def is_allowed(candidate: Column) -> Column:
        return suits(candidate) & ~F.array_contains(
            "_barred", candidate.candidate_id
        ).eqNullSafe(True)

    is_incomplete = (F.size("_found") < k) & (F.size("_head") == prefix_size)
    needs_fallback = is_incomplete | (F.size("_barred") > MAX_LIST_SIZE).eqNullSafe(
        True
    )
    first_pass = stage(
        readers.join(exclusion_lists, exclusion_key, "left")
        .join(
            broadcast_if_small(prefixes.rows, prefixes.count * prefix_size),
            list(ranking),
        )
        .withColumn("_found", F.slice(F.filter("_head", is_allowed), 1, k))
        .select(*readers.columns, "_found", needs_fallback.alias("_unsettled")),
        unsettled=F.count_if("_unsettled"),
    )
    results = first_pass.rows.where("NOT _unsettled").select(
        *readers.columns, F.inline("_found")
    )
    if not first_pass.metrics["unsettled"]:
        return results
    pending = first_pass.rows.where("_unsettled").select(*readers.columns)
    pending_keys = broadcast_if_small(
        pending.select(*exclusion_key), first_pass.metrics["unsettled"]
    )
    pending_exclusions = stage(barred.join(pending_keys, exclusion_key, "semi")).rows

    def filter_allowed(candidates: DataFrame) -> DataFrame:
        return candidates.where(suits(entry)).join(
            pending_exclusions, pending_exclusions.columns, "anti"
        )

    return union_by_name(
        results, top_k_allowed(pending, rankings, reader, ranking, filter_allowed, k)
    )


def top_k_non_neighbors(
    homes: HomeGroups,
    readers: DataFrame,
    members: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """For each ``person_id`` and ``group_col``, return the top ``k`` members not linked to them.

    ``members`` is keyed by ``candidate_id``. People with the same home are always linked, so those
    in a group's largest home use a ranking that excludes that home. Otherwise, everyone in a large
    cast would have to scan past the rest of that cast.
    """
    members = members.join(homes.rows.toDF("candidate_id", "home"), "candidate_id")
    sizes = members.groupBy(group_col, "home").count().groupBy(group_col)
    largest = stage(
        sizes.agg(F.max_by("home", F.struct("count", "home")).alias("largest"))
    ).rows
    in_largest = F.col("home") == F.col("largest")

    ranking = [group_col, "for_largest"]
    ranking_flags = F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
    entries = members.join(largest, group_col).withColumn(
        "for_largest", F.explode(ranking_flags)
    )
    rankings = stage(
        number_rows(entries.drop("largest"), order_by, "position", ranking)
    )
    readers_with_home = readers.join(homes.rows, "person_id").join(largest, group_col)
    home_cols = in_largest.alias("for_largest"), F.col("home").alias("own_home")
    return top_k_excluding(
        readers_with_home.select("person_id", group_col, *home_cols),
        rankings.rows,
        reader="person_id",
        ranking=ranking,
        barred=homes.bridges().select("src", "dst").toDF("person_id", "candidate_id"),
        k=k,
        suits=lambda entry: entry.home != F.col("own_home"),
    ).drop("home", "own_home")
