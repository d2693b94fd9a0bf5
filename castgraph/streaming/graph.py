"""Streaming jobs that incrementally update edges, distances and components as credits arrive.

One credit can affect distant vertices, which per-key streaming state cannot express. These jobs
therefore keep their state in stored tables and propagate changes from the vertices in each batch.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castgraph.defaults import MAX_HOPS
from castgraph.operators.components import label_components, assign_group_ids
from castgraph.operators.frames import ordered_pair, union_by_name
from castgraph.operators.graph import is_valid_appearance
from castgraph.operators.joins import (
    BLOCK_SIZE,
    ReusableJoinTable,
    fits_broadcast,
    repartition_salted_pairs,
    join_in_blocks,
)
from castgraph.operators.traversal import init_frontier, single_seed
from castgraph.sources.store import BatchTable
from castgraph.streaming.base import StreamJob
from castgraph.workspace import Stage, stage

_PAIR_COLUMNS = ["person_a", "person_b"]
_MEMBERSHIP_KEY = ["title", "person_id"]


class FirstCollaborations(StreamJob):
    """Maintains the edge table with the time and title of each pair's first collaboration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.entries = self._table(
            "entries",
            "title STRING, person_id BIGINT, entered_at TIMESTAMP",
            _MEMBERSHIP_KEY,
        )
        self.edges = self._table(
            "edges",
            "person_a BIGINT, person_b BIGINT, linked_at TIMESTAMP, title STRING",
            _PAIR_COLUMNS,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_MEMBERSHIP_KEY, "credited_at").dropna()

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*_MEMBERSHIP_KEY).agg(
            F.min("credited_at").alias("entered_at")
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        stored_df = _prefilter_stored_rows(
            self.entries.history(batch), Stage(batch_df, batch_df.count()), "title"
        )
        memberships = union_by_name(
            batch_df, stored_df.withColumnRenamed("entered_at", "known_at")
        )
        casts = _get_changed_casts(memberships)
        self.entries.write(
            casts.rows.where("moved").select(*_MEMBERSHIP_KEY, "entered_at"), batch
        )

        # Edge timestamps only decrease, so a pair's earliest stored row is its current version.
        stored_edges = _prefilter_stored_rows(
            self.edges.history(batch), casts, "person_id", "person_a"
        )
        endpoints = union_by_name(
            stored_edges.select("person_a"),
            casts.rows.selectExpr("person_id AS person_a"),
        )
        candidates = union_by_name(
            stored_edges.withColumn("is_new", F.lit(False)),
            _get_changed_coappearances(casts.rows).withColumn("is_new", F.lit(True)),
        )
        salted_df = repartition_salted_pairs(
            candidates,
            *_PAIR_COLUMNS,
            ReusableJoinTable(endpoints, "person_a").hot_keys.rows,
        )
        first_edge = F.min(F.struct("linked_at", "title", "is_new")).alias("first")
        earliest = (
            salted_df.groupBy(*_PAIR_COLUMNS, "_salt")
            .agg(first_edge)
            .select(*_PAIR_COLUMNS, "first.*")
        )
        self.edges.write(earliest.where("is_new").drop("is_new"), batch)

    def result(self) -> DataFrame:
        return self.edges.read_pairs()


def _prefilter_stored_rows(
    stored_df: DataFrame, lookup_keys: Stage, column: str, key: str | None = None
) -> DataFrame:
    """Filter stored rows by broadcast semi join. Skipped for large batches, where it costs more."""
    if not fits_broadcast(stored_df.sparkSession, lookup_keys.count):
        return stored_df
    keys_df = lookup_keys.rows.select(column).toDF(key or column)
    return stored_df.join(F.broadcast(keys_df), keys_df.columns, "semi")


def _get_changed_casts(memberships: DataFrame) -> Stage:
    """Return the full cast and ``cast_size`` of each title with a new or backdated membership.

    Such memberships are flagged ``moved``. A later episode with the same cast changes nothing, so
    its pairs are not regenerated.
    """
    hot_keys = ReusableJoinTable(memberships, "title").hot_keys.rows
    entries = (
        repartition_salted_pairs(memberships, *_MEMBERSHIP_KEY, hot_keys)
        .groupBy("title", "_salt", "person_id")
        .agg(
            F.min("entered_at").alias("offered_at"), F.min("known_at").alias("known_at")
        )
        .withColumn("entered_at", F.least("offered_at", "known_at"))
        .withColumn("moved", ~F.col("entered_at").eqNullSafe(F.col("known_at")))
    )
    agg_exprs = {"cast_size": F.count("*"), "changed": F.bool_or("moved")}
    regular_df, hot_df = (
        entries.join(F.broadcast(hot_keys), "title", how) for how in ("anti", "semi")
    )
    cast_window = Window.partitionBy("title", "_salt")
    totals = hot_df.groupBy("title").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    with_stats = union_by_name(
        regular_df.withColumns(
            {name: expr.over(cast_window) for name, expr in agg_exprs.items()}
        ),
        hot_df.join(F.broadcast(totals), "title"),
    )
    return stage(
        with_stats.where("changed").select(
            *_MEMBERSHIP_KEY, "entered_at", "moved", "cast_size"
        )
    )


def _get_changed_coappearances(casts: DataFrame) -> DataFrame:
    """Return one timestamped edge per title and pair in which either member is ``moved``."""
    is_small_cast = F.col("cast_size") <= BLOCK_SIZE
    other_columns = ["other", "other_entered_at", "other_moved"]
    members = F.collect_list(F.struct("person_id", "entered_at", "moved")).alias(
        "members"
    )
    small_cast_pairs = (
        casts.where(is_small_cast)
        .groupBy("title")
        .agg(members)
        .select("*", F.inline("members"))
        .select("*", F.inline("members").alias(*other_columns))
        .where("person_id < other AND (moved OR other_moved)")
    )
    large_casts = casts.where(~is_small_cast)
    other_members = large_casts.toDF("title", *other_columns, "cast_size")
    large_cast_pairs = join_in_blocks(
        large_casts.where("moved"), other_members, ["title"], "other", "cast_size"
    )
    return union_by_name(
        small_cast_pairs, large_cast_pairs.where("person_id < other OR NOT other_moved")
    ).select(
        *ordered_pair("person_id", "other"),
        F.greatest("entered_at", "other_entered_at").alias("linked_at"),
        "title",
    )


class _DistanceState:
    """Stored distances and pending updates for one vertex type (person or title) during a batch."""

    def __init__(
        self, key: str, distances: BatchTable, memberships: BatchTable, batch: int
    ) -> None:
        self._key = key
        self._distances = distances
        self._seats = memberships
        self._batch = batch
        self._lowered: list[DataFrame] = []
        self.all_seats = ReusableJoinTable(memberships.read(), key)

    def across(self, memberships: Stage) -> DataFrame:
        """Propagate stored distances to neighbouring vertices along the given memberships."""
        stored = stage(self._distances.look_up(memberships, self._batch))
        return (
            ReusableJoinTable(memberships.rows, self._key)
            .join(stored.rows, stored.count)
            .drop(self._key)
        )

    def accept(self, candidates: DataFrame) -> Stage:
        """Record and return the candidate distances that are new or shorter than the known ones."""
        best = stage(self._smallest(candidates))
        if not best.count:
            return best
        if fits_broadcast(candidates.sparkSession, best.count):
            stored = self._distances.look_up(best, self._batch)
        else:
            stored = self._distances.history(self._batch)
        pending = (_prefilter_stored_rows(df, best, self._key) for df in self._lowered)
        known = union_by_name(stored, *pending).withColumnRenamed("distance", "known")
        improved = self._smallest(union_by_name(best.rows, known)).where(
            "known IS NULL OR distance < known"
        )
        updates = stage(improved.drop("known"))
        self._lowered.append(updates.rows)
        return updates

    def pass_on(self, updates: Stage) -> DataFrame:
        """Propagate updated distances to all neighbouring vertices."""
        memberships = self.all_seats
        if fits_broadcast(updates.rows.sparkSession, updates.count):
            memberships = ReusableJoinTable(self._seats.look_up(updates), self._key)
        return memberships.join(updates.rows, updates.count).drop(self._key)

    def save(self) -> None:
        """Upsert the pending distance updates."""
        empty_df = self._distances.read(before=self._batch).limit(0)
        self._distances.write(
            self._smallest(union_by_name(empty_df, *self._lowered)), self._batch
        )

    def _smallest(self, df: DataFrame) -> DataFrame:
        min_exprs = (
            F.min(name).alias(name) for name in df.columns if name != self._key
        )
        return df.groupBy(self._key).agg(*min_exprs)


class Distances(StreamJob):
    """Maintains the shortest distance to each person within ``max_hops`` of the origin.

    A title's distance is that of its nearest cast member. New credits can only shorten distances,
    so each batch relaxes its new membership edges and continues only from the people and titles
    that improved. Memberships are stored twice, sorted by title and by person, so small lookups
    avoid a full scan: adding a person to a very large cast touches only a few rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, origin: int, max_hops: int = MAX_HOPS
    ) -> None:
        super().__init__(spark, path)
        self._origin = init_frontier(single_seed(spark, origin))
        self._max_hops = max_hops
        self.casts = self._table("casts", "title STRING, person_id BIGINT")
        self.careers = self._table("careers", "person_id BIGINT, title STRING")
        self.title_distances = self._table(
            "titles", "title STRING, distance INT", ["title"]
        )
        self.distances = self._table(
            "distances", "person_id BIGINT, distance INT", ["person_id"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_valid_appearance()).select(*_MEMBERSHIP_KEY)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def store(self, batch_df: DataFrame, batch: int) -> None:
        stored_df = self.careers.look_up(
            Stage(batch_df, batch_df.count()), before=batch
        )
        new_memberships = stage(batch_df.join(stored_df, _MEMBERSHIP_KEY, "anti"))
        self.casts.write(new_memberships.rows, batch)
        self.careers.write(new_memberships.rows, batch)

        people = _DistanceState("person_id", self.distances, self.careers, batch)
        titles = _DistanceState("title", self.title_distances, self.casts, batch)
        next_hop = {"distance": F.col("distance") + 1}
        person_frontier = people.accept(
            union_by_name(
                self._origin, titles.across(new_memberships).withColumns(next_hop)
            )
        )
        below_max_hops = F.col("distance") < self._max_hops
        with people.all_seats.pinned(), titles.all_seats.pinned():
            title_candidates = union_by_name(
                people.across(new_memberships), people.pass_on(person_frontier)
            )
            while (
                title_frontier := titles.accept(title_candidates.where(below_max_hops))
            ).count:
                person_frontier = people.accept(
                    titles.pass_on(title_frontier).withColumns(next_hop)
                )
                title_candidates = people.pass_on(person_frontier)
        titles.save()
        people.save()

    def result(self) -> DataFrame:
        return (
            self._origin if self.distances.last_batch() < 0 else self.distances.read()
        )


class Components(StreamJob):
    """Maintains each person's connected component as new credits merge components.

    A title is represented by one cast member and a component by its smallest person ID. Each batch
    connects only these representatives, then relabels the people in the merged components.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.titles = self._table("titles", "title STRING, stand_in BIGINT")
        self.people = self._table(
            "people", "person_id BIGINT, component_id BIGINT", ["person_id"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_valid_appearance()).select(*_MEMBERSHIP_KEY)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def store(self, batch_df: DataFrame, batch: int) -> None:
        edges = self._tie_to_stand_ins(batch_df, batch)
        vertices = stage(
            edges.select(F.explode(F.array("a", "b")).alias("person_id")).distinct()
        )
        stored_labels = stage(
            self.people.read(before=batch, matching=vertices.rows)
        ).rows
        new_people = vertices.rows.join(stored_labels, "person_id", "anti")
        id_mapping = _get_component_merges(edges, stored_labels)
        # An ID retired by a merge is never reused, so every stored row with a live ID is current.
        to_relabel = self.people.read(
            before=batch, matching=id_mapping.select("component_id")
        )
        updates = (
            union_by_name(
                to_relabel, new_people.withColumn("component_id", F.col("person_id"))
            )
            .join(id_mapping, "component_id", "left")
            .select(
                "person_id",
                F.coalesce("merged_id", "component_id").alias("component_id"),
            )
        )
        self.people.write(updates, batch)

    def result(self) -> DataFrame:
        """Return one row per component with its ``people`` and ``titles`` counts."""
        title_counts = (
            self.titles.read().groupBy(F.col("stand_in").alias("person_id")).count()
        )
        return (
            self.people.read()
            .join(title_counts, "person_id", "left")
            .groupBy("component_id")
            .agg(F.count("*").alias("people"), F.sum("count").alias("titles"))
        )

    def _tie_to_stand_ins(self, memberships: DataFrame, batch: int) -> DataFrame:
        """Return an edge ``(a, b)`` from each person to their title's representative.

        Also assigns and stores a representative for each new title.
        """
        titles = memberships.groupBy("title").agg(F.min("person_id").alias("stand_in"))
        stored_titles = stage(
            self.titles.read(before=batch, matching=titles.select("title"))
        ).rows
        new_titles = stage(titles.join(stored_titles, "title", "anti")).rows
        self.titles.write(new_titles, batch)
        joined_df = memberships.join(union_by_name(stored_titles, new_titles), "title")
        return joined_df.select("person_id", "stand_in").toDF("a", "b")


def _get_component_merges(edges: DataFrame, stored_labels: DataFrame) -> DataFrame:
    """Map each ``component_id`` that ``edges`` connect to a smaller ID to its ``merged_id``."""
    for endpoint in ("a", "b"):
        edges = edges.join(stored_labels.toDF(endpoint, "group"), endpoint, "left")
        edges = edges.withColumn(endpoint, F.coalesce("group", endpoint)).drop("group")
    merged = assign_group_ids(
        label_components(edges).toDF("person_id", "label"), "merged"
    )
    id_mapping = merged.select(F.col("person_id").alias("component_id"), "merged_id")
    return stage(id_mapping.where("merged_id != component_id")).rows
