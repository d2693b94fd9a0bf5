"""The collaboration graph, stored as bipartite person-title memberships.

Two people are adjacent when they share a title. A cast of n people takes n membership rows but
O(n^2) edges, so traversals go from people to titles and back without materialising the edges.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.operators.joins import ReusableJoinTable
from castgraph.workspace import stage


def is_valid_appearance() -> Column:
    """Return a predicate that is true when both ``person_id`` and ``title`` are non-null."""
    return F.col("person_id").isNotNull() & F.col("title").isNotNull()


class Memberships:
    """Rows of ``person_id`` and ``title_id``, prepared for repeated joins on either key.

    ``size`` and ``title_count`` are upper bounds on the row and title counts. They determine
    whether a table with one row per person or per title is small enough to broadcast.
    """

    def __init__(self, rows: DataFrame, size: int, title_count: int) -> None:
        self.rows = rows
        self.size = size
        self.title_count = title_count
        self.spark = rows.sparkSession
        self.by_person = ReusableJoinTable(rows, "person_id")
        self.by_title = ReusableJoinTable(rows, "title_id")

    def titles_of(self, people: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Join people to their memberships. Pass ``max_rows`` if a person can have several rows."""
        return self.by_person.join(people, self.size if max_rows is None else max_rows)

    def casts_of(self, titles: DataFrame, per_title: int = 1) -> DataFrame:
        """Join titles to their memberships.

        ``per_title`` is an upper bound on the input size per title, measured in narrow rows.
        """
        return self.by_title.join(titles, self.title_count * per_title)

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Keep the partitioned memberships cached for repeated joins within the context."""
        with self.by_person.pinned(), self.by_title.pinned():
            yield


class CastGraph(Memberships):
    """Distinct memberships enriched with their title's ``cast_size`` and ``year``.

    ``titles`` maps each ``title_id`` to its ``title``, ``cast_size`` and ``year``. Ids increase
    with cast size, so a person's largest ``title_id`` identifies their largest cast.
    """

    def __init__(
        self, rows: DataFrame, size: int, titles: DataFrame, title_count: int
    ) -> None:
        super().__init__(rows, size, title_count)
        self.titles = titles

    def where(self, condition: Column) -> "CastGraph":
        """Return the subgraph of titles whose ``cast_size`` and ``year`` satisfy the condition."""
        rows = self.rows.where(condition)
        titles = self.titles.where(condition)
        return CastGraph(rows, self.size, titles, self.title_count)

    def linked(self) -> "CastGraph":
        """Filter out single-person casts, leaving exactly the people with at least one edge."""
        return self.where(F.col("cast_size") > 1)

    def dated(self) -> "CastGraph":
        """Return the subgraph of titles with a non-null year."""
        return self.where(F.col("year").isNotNull())

    def people(self) -> DataFrame:
        """Return the distinct ``person_id`` values."""
        return self.rows.select("person_id").distinct()


def build_graph(
    df: DataFrame, member: str = "person_id", group: str = "title"
) -> CastGraph:
    """Build the graph from any membership table, given its ``member`` and ``group`` columns.

    Rows with a null in either column are dropped and the rest are deduplicated. A title's year is
    its minimum ``release_year``, or null if the table has no such column.
    """
    year = (
        F.col("release_year")
        if "release_year" in df.columns
        else F.lit(None).cast("int")
    )
    appearances = df.select(
        F.col(member).alias("person_id"),
        F.col(group).alias("title"),
        year.alias("year"),
    ).where(is_valid_appearance())
    # Deduplicate first, so the input is read once and a series' episodes don't skew a single task.
    deduplicated = stage(
        appearances.groupBy("person_id", "title").agg(F.min("year").alias("year"))
    )
    titles = stage(
        deduplicated.rows.groupBy("title")
        .agg(F.count("*").alias("cast_size"), F.min("year").alias("year"))
        .orderBy("cast_size", "title")
        .withColumn("title_id", F.monotonically_increasing_id())
    )
    enriched = ReusableJoinTable(deduplicated.rows.drop("year"), "title").join(
        titles.rows, titles.count
    )
    memberships = stage(enriched.select("person_id", "title_id", "cast_size", "year"))
    deduplicated.discard()
    return CastGraph(memberships.rows, memberships.count, titles.rows, titles.count)
