"""Pairs of people who share multiple titles, expanded only as far as each query requires.

If k people appear in the same two large casts, they produce O(k^2) equivalent repeat pairs. These
are stored as one row per pair of twin classes (see :mod:`castgraph.operators.twins`), and only
pairs that also share a small cast get their own row. Without twins, every repeat pair is listed.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import (
    symmetrize_pairs,
    ordered_pair,
    union_by_name,
    top_per_group,
)
from castgraph.operators.joins import ReusableJoinTable, join_in_blocks
from castgraph.operators.links import Links
from castgraph.operators.twins import (
    in_large_cast,
    get_representative_memberships,
    with_representative,
)
from castgraph.workspace import stage

_PAIR_COLUMNS = ["person_a", "person_b"]
_COAPPEARANCE_COLUMNS = ["person_id", "other", "other_home"]
_CLASS_PAIR_COLUMNS = ["src", "twin"]


class RepeatPairs:
    """Views of :attr:`Links.repeats` that avoid quadratic growth in the twin class size."""

    def __init__(self, links: Links) -> None:
        self._links, self._twins = links, links.twins

    @cached_property
    def in_person(self) -> DataFrame:
        """Repeat pairs whose ``shared_titles`` exceeds the count from :meth:`through_crowds`."""
        if not self._twins:
            return self._links.repeats
        pairs = self._with_classes(self._links.recounted_people, *_PAIR_COLUMNS)
        shared = (F.col("surplus") + F.coalesce("shared_titles", F.lit(1))).alias(
            "shared_titles"
        )
        return stage(
            pairs.join(self._class_pairs, _CLASS_PAIR_COLUMNS, "left").select(
                *_PAIR_COLUMNS, shared
            )
        ).rows

    def through_crowds(
        self, people: DataFrame, value_col: str, k: int
    ) -> list[DataFrame]:
        """Join each class's ``k`` smallest values to everyone sharing multiple large casts with it.

        ``people`` has one row per ``person_id``. Each output row has the receiving ``person_id``,
        ``value_col`` and the number of shared large casts as ``shared_titles``. Twins also receive
        the values of their own class.
        """
        if not self._twins:
            return []
        sources = with_representative(people, self._twins, "person_id", "src")
        top_values = top_per_group(sources, ["src"], [value_col], k).select(
            "src", value_col
        )
        class_pairs, class_members = self._sides
        class_values = stage(class_pairs.join(top_values, self._links.homes.count + 1))
        person_values = class_members.join(class_values.rows, class_values.count)
        return [person_values.select("person_id", value_col, "shared_titles")]

    def leading(self, k: int) -> DataFrame:
        """Return the repeat pairs needed to rank by ``shared_titles``, ties broken by smaller id.

        Pairs that share only large casts are included only if they contain one of the ``k``
        smallest ids of a class.
        """
        people = self._links.homes.rows.withColumn("other", F.col("person_id"))
        return self._with_personal(self.through_crowds(people, "other", k))

    def meeting(self, thresholds: DataFrame) -> DataFrame:
        """Return a superset of the repeat pairs that meet both people's shared-title thresholds.

        ``thresholds`` has one row per ``person_id`` of interest, with the threshold in ``need``.
        """
        if not self._twins:
            return self.in_person
        people = with_representative(
            thresholds.select("person_id", "need"), self._twins, "person_id", "src"
        )
        people = people.withColumn("group", F.struct("src", "need"))
        groups = stage(people.groupBy("group").agg(F.count("*").alias("size")))
        targets = groups.rows.withColumn("twin", F.col("group.src"))
        matches = ReusableJoinTable(self._class_pairs, "twin").join(
            targets, groups.count
        )
        matches = stage(matches.where("shared_titles >= group.need"))
        src_members = ReusableJoinTable(people.drop("group"), "src").join(
            matches.rows, matches.count
        )
        dst_members = ReusableJoinTable(
            people.selectExpr("group", "person_id AS other"), "group"
        )
        pairs = join_in_blocks(
            src_members.where("shared_titles >= need"),
            dst_members.join(groups.rows, groups.count),
            ["group"],
            "other",
            "size",
        )
        return self._with_personal([pairs.where("person_id < other")])

    def by_year(self) -> DataFrame:
        """Return ``shared_titles`` per ``history`` and ``year``, weighted by a count of ``pairs``.

        Covers every repeat pair and some other pairs. A pair that also shares a small cast gets
        its own history, plus a weight of -1 that removes it from the class-level history.
        """
        homes = self._links.homes
        if not self._twins:
            away = self._away_by_year(homes.graph.rows)
            return _aggregate_pair_histories(
                union_by_name(away, self._at_home(away)), "own", 1
            )
        class_counts = self._crowds_by_year()
        away = self._away_by_year(homes.graph.rows.where(~in_large_cast()))
        pairs = self._with_classes(
            away.select(_COAPPEARANCE_COLUMNS).distinct(), "person_id", "other"
        )
        inherited = stage(pairs.join(class_counts, _CLASS_PAIR_COLUMNS, "left")).rows
        large_cast_counts = inherited.where("count IS NOT NULL")
        at_home = self._at_home(inherited.where("count IS NULL"))
        return union_by_name(
            _aggregate_pair_histories(
                union_by_name(away, large_cast_counts, at_home), "own", 1
            ),
            _aggregate_pair_histories(large_cast_counts, "left", -1),
            self._class_histories(class_counts),
        )

    @cached_property
    def _class_pairs(self) -> DataFrame:
        return self._links.class_surplus.selectExpr(
            *_CLASS_PAIR_COLUMNS, "surplus + 1 AS shared_titles"
        )

    @cached_property
    def _sides(self) -> tuple[ReusableJoinTable, ReusableJoinTable]:
        members = with_representative(
            self._links.homes.rows.drop("home"), self._twins, "person_id", "twin"
        )
        return ReusableJoinTable(self._class_pairs, "src"), ReusableJoinTable(
            members, "twin"
        )

    def _with_classes(self, pairs: DataFrame, *person_cols: str) -> DataFrame:
        for person_col, class_col in zip(person_cols, _CLASS_PAIR_COLUMNS, strict=True):
            pairs = with_representative(pairs, self._twins, person_col, class_col)
        return pairs

    def _with_personal(self, large_cast_pairs: list[DataFrame]) -> DataFrame:
        if not large_cast_pairs:
            return self.in_person
        non_self_pairs = union_by_name(*large_cast_pairs).where("person_id != other")
        pairs = non_self_pairs.select(
            *ordered_pair("person_id", "other"), "shared_titles"
        )
        max_shared = F.max("shared_titles").alias("shared_titles")
        return (
            union_by_name(self.in_person, pairs).groupBy(_PAIR_COLUMNS).agg(max_shared)
        )

    def _away_by_year(self, memberships: DataFrame) -> DataFrame:
        coappearances = self._links.homes.meetings(both_away=True, among=memberships)
        return stage(coappearances.groupBy(*_COAPPEARANCE_COLUMNS, "year").count()).rows

    def _at_home(self, pairs: DataFrame) -> DataFrame:
        coappearances = self._links.with_home_meeting(
            pairs.select(_COAPPEARANCE_COLUMNS).distinct()
        )
        return coappearances.where("at_home IS NOT NULL").selectExpr(
            *_COAPPEARANCE_COLUMNS, "at_home.year", "1 AS count"
        )

    def _crowds_by_year(self) -> DataFrame:
        """Count shared large casts per ``year``, within and between classes (both directions)."""
        memberships = get_representative_memberships(self._links.graph, self._twins)
        away = self._away_by_year(memberships)
        cross_class = symmetrize_pairs(
            union_by_name(away, self._at_home(away)), "person_id", "other"
        )
        coappearances = union_by_name(
            cross_class.withColumnRenamed("dst", "twin"),
            memberships.withColumn("src", memberships.twin),
        )
        return stage(coappearances.groupBy(*_CLASS_PAIR_COLUMNS, "year").count()).rows

    def _class_histories(self, class_counts: DataFrame) -> DataFrame:
        sizes = stage(self._twins.rows.groupBy("twin").count()).rows
        with_sizes = class_counts.where("src <= twin")
        for name in _CLASS_PAIR_COLUMNS:
            with_sizes = with_sizes.join(sizes.toDF(name, f"{name}_size"), name, "left")
        return with_sizes.fillna(1, ["src_size", "twin_size"]).selectExpr(
            "struct('classes' AS kind, src AS person_a, twin AS person_b) AS history",
            "year",
            "count AS shared_titles",
            "if(src = twin, src_size * (src_size - 1) div 2, src_size * twin_size) AS pairs",
        )


def _aggregate_pair_histories(
    coappearances: DataFrame, kind: str, weight: int
) -> DataFrame:
    history = F.struct(F.lit(kind).alias("kind"), *ordered_pair("person_id", "other"))
    per_year = coappearances.groupBy(history.alias("history"), "year")
    return per_year.agg(F.sum("count").alias("shared_titles")).withColumn(
        "pairs", F.lit(weight)
    )
