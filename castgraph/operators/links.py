"""Exact degrees and neighbour sums, computed without materialising the edge list.

Summing over a person's casts is linear in the number of memberships, but counts a co-star once per
shared title. Correcting this only requires the *repeat pairs*, who share two or more titles. The
smaller of two shared titles cannot be either person's *home* (largest) title, so these pairs are
found among non-home co-appearances (see :mod:`castgraph.operators.homes`). Members of a large cast
are therefore only paired if they also appear in a larger one. Even then, counts and sums pair
equivalence classes rather than individuals (see :mod:`castgraph.operators.twins`).
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.frames import symmetrize_pairs, ordered_pair, union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.homes import HomeGroups
from castgraph.operators.joins import ReusableJoinTable, broadcast_if_small
from castgraph.operators.twins import (
    find_twins,
    in_large_cast,
    get_representative_memberships,
    with_representative,
)
from castgraph.workspace import Stage, stage

_PAIR_COLUMNS = ["person_id", "other", "other_home"]


class Links:
    """A graph's links, represented implicitly by its memberships and repeat pairs.

    If title-level ``scope`` columns such as ``year`` are given, :attr:`repeats` and
    :meth:`degrees` treat each scope as a separate graph.
    """

    def __init__(self, graph: CastGraph, scope: Sequence[str] = ()) -> None:
        self.homes = HomeGroups(graph, scope)
        self.graph = self.homes.graph
        self._scope = list(scope)

    @cached_property
    def repeats(self) -> DataFrame:
        """All pairs ``person_a`` < ``person_b`` with two or more ``shared_titles``."""
        counts = (
            self.homes.meetings(both_away=True)
            .groupBy(*self._scope, *_PAIR_COLUMNS)
            .count()
        )
        shared_titles = F.col("count") + F.col("at_home").isNotNull().cast("int")
        pairs = self.with_home_meeting(counts).select(
            *self._scope,
            *ordered_pair("person_id", "other"),
            shared_titles.alias("shared_titles")
        )
        return stage(pairs.where("shared_titles > 1")).rows

    def degrees(self) -> DataFrame:
        """Return each linked person's exact ``degree``: total co-appearances minus duplicates."""
        raw_counts = self.graph.rows.withColumn("degree", F.col("cast_size") - 1)
        corrections = symmetrize_pairs(self.recounted_people).withColumns(
            {"person_id": F.col("src"), "degree": -F.col("surplus")}
        )
        ones = self.homes.rows.drop("home").withColumn("degree", F.lit(1))
        terms = union_by_name(
            raw_counts, corrections, *self._crowd_corrections(ones, ["degree"])
        )
        return terms.groupBy(*self._scope, "person_id").agg(
            F.sum("degree").alias("degree")
        )

    def neighbour_sums(
        self,
        values: DataFrame,
        max_rows: int,
        by: Sequence[str] = (),
        max_groups: int = 1,
    ) -> DataFrame:
        """Sum every value column over each person's distinct neighbours.

        Values are summed per title, joined to the title's cast and then corrected for overcounting.
        ``values`` has at most ``max_rows`` rows, one per ``person_id`` and combination of ``by``
        columns, with at most ``max_groups`` such combinations. People whose neighbours have no
        values are either omitted or get zeros.
        """
        cols = [name for name in values.columns if name not in ("person_id", *by)]
        sums = [F.sum(name).alias(name) for name in cols]
        per_title = (
            self.graph.titles_of(values, max_rows).groupBy("title_id", *by).agg(*sums)
        )
        deltas = self._surplus.join(values, max_rows).withColumns(
            {
                "person_id": F.col("dst"),
                **{name: -F.col(name) * F.col("surplus") for name in cols},
            }
        )
        class_deltas = self._crowd_corrections(values, cols, by, max_groups)
        terms = union_by_name(
            self.graph.casts_of(per_title, max_groups), deltas, *class_deltas
        )
        return terms.groupBy("person_id", *by).agg(*sums)

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Reuse partitioned tables across calls to :meth:`neighbour_sums` within this context."""
        with self.graph.pinned(), self._surplus.pinned():
            yield

    def with_home_meeting(self, pairs: DataFrame) -> DataFrame:
        """Add ``at_home``, which is non-null if ``person_id`` also appears in ``other_home``.

        Apart from non-home titles, a pair can only share the smaller of their two home titles.
        """
        memberships = self.graph.rows.select(
            "person_id",
            F.col("title_id").alias("other_home"),
            F.struct("year").alias("at_home"),
        )
        return pairs.join(memberships, ["person_id", "other_home"], "left")

    @cached_property
    def twins(self) -> Stage | None:
        """People and their representative ``twin``, or None if no large casts overlap enough."""
        return find_twins(self.graph, self._scope)

    @cached_property
    def _class_meetings(self) -> DataFrame:
        """Pairs of representatives in non-home large casts, with their overcount as ``surplus``."""
        pairs = self.homes.meetings(
            both_away=True, among=get_representative_memberships(self.graph, self.twins)
        )
        counts = self.with_home_meeting(
            pairs.groupBy(*self._scope, *_PAIR_COLUMNS).count()
        )
        surplus = (F.col("count") - F.col("at_home").isNull().cast("int")).alias(
            "surplus"
        )
        return stage(
            counts.select(*self._scope, *ordered_pair("person_id", "other"), surplus)
        ).rows

    @cached_property
    def recounted_people(self) -> DataFrame:
        """Each pair's overcount (``surplus``) that class-level corrections do not cover."""
        pair_key = [*self._scope, "person_a", "person_b"]
        if not self.twins:
            return self.repeats.select(
                *pair_key, (F.col("shared_titles") - 1).alias("surplus")
            )
        costars = self.homes.meetings(
            both_away=True, among=self.graph.rows.where(~in_large_cast())
        )
        df = self.with_home_meeting(
            costars.groupBy(*self._scope, *_PAIR_COLUMNS).count()
        )
        for person_col, representative_col in (("person_id", "src"), ("other", "dst")):
            df = with_representative(df, self.twins, person_col, representative_col)
        df = df.join(
            symmetrize_pairs(self._class_meetings), ["src", "dst", *self._scope], "left"
        )
        no_other_titles = F.col("at_home").isNull() & F.col("surplus").isNull()
        surplus = (F.col("count") - no_other_titles.cast("int")).alias("surplus")
        pairs = df.select(*self._scope, *ordered_pair("person_id", "other"), surplus)
        return stage(pairs.where("surplus > 0")).rows

    def _crowd_corrections(
        self,
        values: DataFrame,
        cols: Sequence[str],
        by: Sequence[str] = (),
        max_groups: int = 1,
    ) -> list[DataFrame]:
        """Return corrections for overcounting in large casts, if there are equivalence classes.

        Members of a class count each other once per large cast. The class sum also includes each
        person's own value, which is corrected separately and so is added back here.
        """
        if not self.twins:
            return []
        class_key = F.struct(*self._scope, "twin").alias("class")
        keyed = with_representative(values, self.twins, "person_id", "src")
        per_class = keyed.groupBy("src", *self._scope, *by).agg(
            *(F.sum(c).alias(c) for c in cols)
        )
        corrections = (
            per_class.join(self.class_surplus, ["src", *self._scope])
            .groupBy(class_key, *by)
            .agg(*(F.sum(-F.col(name) * F.col("surplus")).alias(name) for name in cols))
        )
        members = with_representative(
            self.homes.rows, self.twins, "person_id", "twin"
        ).select("*", class_key)
        intra_class = self.class_surplus.where("src = twin")
        own_values = keyed.join(
            broadcast_if_small(intra_class, self.twins.count), ["src", *self._scope]
        )
        return [
            ReusableJoinTable(members, "class").join(
                corrections, self.homes.count * max_groups
            ),
            own_values.withColumns(
                {name: F.col(name) * F.col("surplus") for name in cols}
            ),
        ]

    @cached_property
    def class_surplus(self) -> DataFrame:
        """The number of extra times large casts count class ``src`` towards class ``twin``."""
        reps = self.twins.rows.where("person_id = twin")
        members = self.graph.rows.where(in_large_cast()).join(
            reps, ["person_id", *self._scope]
        )
        intra_class = members.groupBy(
            *self._scope, F.col("person_id").alias("src"), "twin"
        ).agg((F.count("*") - 1).alias("surplus"))
        inter_class = symmetrize_pairs(self._class_meetings.where("surplus > 0"))
        return stage(
            union_by_name(intra_class, inter_class.withColumnRenamed("dst", "twin"))
        ).rows

    @cached_property
    def _surplus(self) -> ReusableJoinTable:
        """The number of extra times per-title sums count ``person_id`` towards ``dst``."""
        repeats = symmetrize_pairs(self.recounted_people).select(
            "src", "dst", "surplus"
        )
        self_pairs = (
            self.graph.rows.groupBy("person_id")
            .count()
            .select("person_id", "person_id", "count")
        )
        surplus = stage(repeats.union(self_pairs).toDF("person_id", "dst", "surplus"))
        return ReusableJoinTable(surplus.rows, "person_id")
