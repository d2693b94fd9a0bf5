"""Community detection by greedily merging groups while modularity improves.

The initial groups are the home groups of :mod:`castgraph.operators.homes`, which are cliques.
Merging needs only a table of groups and the edge counts between them, which shrinks with every
pass. If modularity is still low afterwards, a local moving phase reassigns individual people.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.components import assign_group_ids
from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.homes import HomeGroups
from castgraph.operators.joins import broadcast_if_small
from castgraph.workspace import Stage, stage


@dataclass(frozen=True)
class ConvergenceCriteria:
    """Stopping criteria for community detection.

    A phase ends once the relative modularity gain of a pass is below ``worthwhile_gain``. Local
    moving runs only if merging leaves modularity below ``good_modularity``. The people allowed to
    move are sampled randomly, so it stops only after ``patience`` passes without sufficient gain.
    """

    worthwhile_gain: float = 0.02
    good_modularity: float = 0.7
    patience: int = 3

    def was_worthwhile(self, before: float, after: float) -> bool:
        """Return whether the modularity gain is large enough to run another pass."""
        return after - before > self.worthwhile_gain * abs(after)


class _Grouping:
    """A coarsened graph: edge endpoint counts (``ends``) per group pair and ``volume`` per group.

    Counts are symmetric, so only pairs with ``src`` >= ``dst`` are stored, including self-loops.
    """

    def __init__(self, edges: DataFrame) -> None:
        internal_ends = F.when(F.col("src") == F.col("dst"), F.col("ends")).otherwise(0)
        aggregated = edges.groupBy("src", "dst").agg(F.sum("ends").alias("ends"))
        self._ends = stage(
            aggregated,
            inside=F.sum(internal_ends),
            total=F.sum(2 * F.col("ends") - internal_ends),
        )
        incident = self._ends.rows.selectExpr(
            "explode(array_distinct(array(src, dst))) src", "ends"
        )
        volumes = incident.groupBy("src").agg(F.sum("ends").alias("volume"))
        self._volumes = stage(volumes, squares=F.sum(F.pow("volume", 2)))
        self._total = self._ends.metrics["total"]
        expected = self._volumes.metrics["squares"] / self._total
        self.modularity = (self._ends.metrics["inside"] - expected) / self._total

    @classmethod
    def of_homes(cls, homes: HomeGroups) -> "_Grouping":
        sizes = homes.rows.groupBy("home").count()
        intra_group = sizes.select(
            "home", "home", F.col("count") * (F.col("count") - 1)
        )
        inter_group = homes.bridges().select("src_home", "dst_home", F.lit(1))
        return cls(
            intra_group.union(inter_group)
            .toDF("src", "dst", "ends")
            .where("src >= dst")
        )

    def best_partners(self) -> Stage:
        """Return the best merge ``partner`` per ``group``, or itself if none improves modularity."""
        edges = self._ends.rows
        for endpoint in ("src", "dst"):
            volumes = self._volumes.rows.toDF(endpoint, f"{endpoint}_volume")
            edges = edges.join(
                broadcast_if_small(volumes, self._volumes.count), endpoint
            )
        forward = F.struct("src", "src_volume", "dst", "dst_volume")
        reverse = F.expr(
            "struct(dst src, dst_volume src_volume, src dst, src_volume dst_volume)"
        )
        edges = edges.select("ends", F.inline(F.array(forward, reverse)))
        expected = F.col("src_volume") / self._total * F.col("dst_volume")
        gain = F.when(F.col("src") == F.col("dst"), 0).otherwise(
            F.col("ends") - expected
        )
        # Penalize large partners so that a few groups do not absorb all their neighbors.
        merge_score = gain / F.sqrt("dst_volume")
        best_partner = F.max_by(
            "dst", F.struct(merge_score, "dst_volume", "dst")
        ).alias("partner")
        return stage(edges.groupBy(F.col("src").alias("group")).agg(best_partner))

    def merged(self, labels: Stage) -> "_Grouping":
        edges = self._ends.rows.withColumn("was_apart", F.col("src") != F.col("dst"))
        for endpoint in ("src", "dst"):
            label_lookup = broadcast_if_small(
                labels.rows.toDF(endpoint, "label"), labels.count
            )
            edges = (
                edges.join(label_lookup, endpoint)
                .withColumn(endpoint, F.col("label"))
                .drop("label")
            )
        ends_expr = "if(was_apart AND src = dst, 2, 1) * ends AS ends"
        return _Grouping(
            edges.selectExpr("greatest(src, dst) src", "least(src, dst) dst", ends_expr)
        )


def find_communities(
    graph: CastGraph, effort: ConvergenceCriteria = ConvergenceCriteria()
) -> DataFrame:
    """Return each linked person's ``community_id`` (smallest member id) and ``community_size``."""
    homes = HomeGroups(graph)
    labels, modularity = merge_home_groups(homes, effort=effort)
    if homes.count and modularity < effort.good_modularity:
        labels = _run_local_moves(homes, labels, effort)
    return assign_group_ids(labels.select("person_id", "label"), "community")


def merge_home_groups(
    homes: HomeGroups,
    max_passes: int | None = None,
    effort: ConvergenceCriteria = ConvergenceCriteria(),
) -> tuple[DataFrame, float]:
    """Return each linked person's ``home`` and merged group ``label``, and the final modularity.

    Each pass relabels every group via its best partner, which shrinks the graph quickly. If that
    does not improve modularity, only mutual best partners are merged, which never lowers it.
    """
    labels = homes.graph.titles.select("title_id", "title_id").toDF("home", "label")
    if not homes.count:
        return homes.residents(labels), 0.0
    grouping = _Grouping.of_homes(homes)
    for _ in itertools.islice(itertools.count(), max_passes):
        partners = grouping.best_partners()
        prev_modularity = grouping.modularity
        for mutual_only in (False, True):
            merges = _merge_with_best_partner(partners, mutual_only)
            candidate = grouping.merged(merges)
            if candidate.modularity > prev_modularity:
                grouping = candidate
                label_lookup = broadcast_if_small(merges.rows, merges.count)
                labels = (
                    labels.toDF("home", "group")
                    .join(label_lookup, "group")
                    .drop("group")
                )
                break
        if not effort.was_worthwhile(prev_modularity, grouping.modularity):
            break
    return homes.residents(labels), grouping.modularity


def _merge_with_best_partner(partners: Stage, mutual_only: bool) -> Stage:
    partner_lookup = broadcast_if_small(
        partners.rows.toDF("partner", "onward"), partners.count
    )
    pair_label = F.least("partner", "onward")
    non_mutual_label = F.col("group") if mutual_only else pair_label
    label = F.when(F.col("onward") == F.col("group"), pair_label).otherwise(
        non_mutual_label
    )
    return stage(
        partners.rows.join(partner_lookup, "partner").select(
            "group", label.alias("label")
        )
    )


def _run_local_moves(
    homes: HomeGroups, labels: DataFrame, effort: ConvergenceCriteria
) -> DataFrame:
    """Move a random half of the people to their best-scoring community in each pass."""
    people = stage(labels.join(homes.degrees(), "person_id"), total=F.sum("degree"))
    best = _score_candidate_moves(homes, people.rows, people.metrics["total"])
    stalled_passes = 0
    for attempt in itertools.count():
        if stalled_passes == effort.patience or not best.metrics["restless"]:
            break
        is_sampled = F.xxhash64(F.lit(f"pass {attempt}"), "person_id") > 0
        label = F.when(is_sampled, F.col("wish")).otherwise(F.col("label"))
        candidate = _score_candidate_moves(
            homes, best.rows.withColumn("label", label), people.metrics["total"]
        )
        before = best.metrics["modularity"]
        after = candidate.metrics["modularity"]
        if after > before:
            best = candidate
        stalled_passes = (
            0 if effort.was_worthwhile(before, after) else stalled_passes + 1
        )
    return best.rows


def _score_candidate_moves(
    homes: HomeGroups, people: DataFrame, total_degree: int
) -> Stage:
    """Add each person's best-scoring community as ``wish`` and compute the current modularity."""
    assignments = people.withColumnRenamed("label", "option")
    volumes = stage(
        assignments.groupBy("option").agg(F.sum("degree").alias("volume"))
    ).rows
    home_counts = stage(assignments.groupBy("home", "option").count()).rows
    dst_labels = assignments.select("person_id", "option").toDF("dst", "option")
    inter_group_edges = homes.bridges().join(dst_labels, "dst")
    candidates = (
        union_by_name(
            inter_group_edges.withColumnRenamed("src", "person_id"), assignments
        )
        .groupBy("person_id", "option")
        .agg(F.count("dst").alias("bridges"))
        .join(people, "person_id")
        .join(volumes, "option")
        .join(home_counts, ["home", "option"], "left")
    )
    is_current = (F.col("option") == F.col("label")).cast("int")
    degree = F.col("degree")
    edge_count = F.col("bridges") + F.coalesce("count", F.lit(0)) - is_current
    excess_edges = edge_count - degree / total_degree * F.col("volume")
    per_person = candidates.groupBy("person_id", "home", "degree", "label").agg(
        F.max_by(
            "option",
            F.struct(
                excess_edges + is_current * degree / total_degree * degree, is_current
            ),
        ).alias("wish"),
        F.sum(is_current * excess_edges / total_degree).alias("share"),
    )
    pending_moves = F.count_if(F.col("wish") != F.col("label"))
    return stage(per_person, modularity=F.sum("share"), restless=pending_moves)
