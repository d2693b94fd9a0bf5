"""Network-level and per-person statistics for the cast graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castgraph.defaults import COHORTS
from castgraph.operators.frames import union_by_name, top_per_group, zero_fill_grid
from castgraph.operators.graph import CastGraph, build_graph, is_valid_appearance
from castgraph.operators.links import Links
from castgraph.operators.repeats import RepeatPairs


def graph_summary(graph: CastGraph) -> DataFrame:
    """Summarise the graph in one row of exact counts, plus the maximum cast size and degree."""
    title_stats = graph.titles.agg(
        F.count("*").alias("titles"),
        F.count_if(F.col("cast_size") == 1).alias("solo_titles"),
        F.sum("cast_size").alias("memberships"),
        F.max("cast_size").alias("largest_cast"),
    )
    people_stats = graph.people().agg(F.count("*").alias("people"))
    degrees = Links(graph).degrees()
    link_stats = degrees.agg(
        F.count("*").alias("linked_people"),
        F.expr("sum(degree) div 2").alias("links"),
        F.max("degree").alias("largest_degree"),
    )
    metrics = (
        "titles",
        "solo_titles",
        "people",
        "linked_people",
        "memberships",
        "links",
        "largest_cast",
        "largest_degree",
    )
    stats = union_by_name(title_stats, people_stats, link_stats)
    return stats.agg(*(F.max(metric).alias(metric) for metric in metrics)).fillna(0)


def careers(appearances: DataFrame) -> DataFrame:
    """Return each credited person's title, lead and collaborator counts and first and last year."""
    per_title = (
        appearances.where(is_valid_appearance())
        .groupBy("person_id", "title")
        .agg(
            F.bool_or(F.col("billing") == 1).alias("lead"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
    )
    per_person = per_title.groupBy("person_id").agg(
        F.count("*").alias("titles"),
        F.count_if("lead").alias("lead_titles"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    degrees = (
        Links(build_graph(appearances))
        .degrees()
        .withColumnRenamed("degree", "collaborators")
    )
    return per_person.join(degrees, "person_id", "left").fillna(0, ["collaborators"])


def career_summaries(appearances: DataFrame, people: DataFrame) -> DataFrame:
    """Return :func:`careers` for every known person, with zero counts for those with no credits."""
    profiles = people.join(careers(appearances), "person_id", "left")
    return profiles.fillna(0, ["titles", "lead_titles", "collaborators"])


def degree_distribution(graph: CastGraph) -> DataFrame:
    """Return the number of people with each degree, and the share with at least that degree."""
    degrees = graph.people().join(Links(graph).degrees(), "person_id", "left").fillna(0)
    counts = degrees.groupBy("degree").agg(F.count("*").alias("people"))
    # A graph with m links has at most 2 * sqrt(m) distinct degrees, so these windows stay small.
    cumulative_count = F.sum("people").over(Window.orderBy(F.desc("degree")))
    total_count = F.sum("people").over(Window.partitionBy())
    return counts.withColumn("share_at_least", cumulative_count / total_count)


def most_connected_per_year(
    graph: CastGraph, people: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` people per year and cohort, by collaborators on that year's titles."""
    degrees = Links(graph.dated(), scope=["year"]).degrees().join(people, "person_id")
    top_k = top_per_group(
        degrees, ["year", "cohort"], [F.desc("degree"), "person_id"], k
    )
    return top_k.select(
        "year",
        "cohort",
        "rank",
        "person_id",
        "person_name",
        F.col("degree").alias("collaborators"),
    )


def yearly_growth(graph: CastGraph) -> DataFrame:
    """Count titles, active people, debuts, and new and repeated collaborations per year.

    Each year's co-appearances are counted from its cast sizes. Subtracting those of pairs who
    already share a title, in the same year or an earlier one, gives the number of new links.
    """
    dated = graph.dated()
    title_stats = dated.titles.select(
        "year",
        F.lit(1).alias("titles"),
        F.expr("cast_size * (cast_size - 1) div 2").alias("new_links"),
    )
    people_stats = (
        dated.rows.select("person_id", "year")
        .distinct()
        .select(
            "year",
            F.lit(1).alias("active_people"),
            _is_first_year("person_id").alias("debuts"),
        )
    )
    repeats = (
        RepeatPairs(Links(dated))
        .by_year()
        .withColumn("first", _is_first_year("history"))
    )
    repeat_stats = repeats.select(
        "year",
        (F.col("pairs") * (F.col("first") - F.col("shared_titles"))).alias("new_links"),
        (F.col("pairs") * (1 - F.col("first"))).alias("repeated_links"),
    )
    metrics = ("titles", "active_people", "debuts", "new_links", "repeated_links")
    return (
        union_by_name(title_stats, people_stats, repeat_stats)
        .groupBy("year")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .fillna(0)
        .withColumn("total_links", F.sum("new_links").over(Window.orderBy("year")))
    )


def _is_first_year(*key_cols: str) -> Column:
    """Return 1 for a key's earliest year and 0 otherwise. Expects one row per key and year."""
    return (F.col("year") == F.min("year").over(Window.partitionBy(*key_cols))).cast(
        "int"
    )


def cohort_mixing(graph: CastGraph, people: DataFrame) -> DataFrame:
    """Count ordered linked pairs per pair of cohorts, with their observed and expected shares."""
    links = Links(graph)
    linked_people = people.join(links.homes.rows, "person_id", "semi")
    flags = {
        f"to_{cohort}": (F.col("cohort") == cohort).cast("int") for cohort in COHORTS
    }
    flagged = linked_people.withColumns(flags).select("person_id", *flags)
    neighbour_counts = links.neighbour_sums(flagged, links.homes.count).join(
        people, "person_id"
    )
    per_cohort = F.map_from_arrays(F.lit(list(COHORTS)), F.array(*flags))
    pair_counts = (
        neighbour_counts.select(
            F.col("cohort").alias("src_cohort"),
            F.explode(per_cohort).alias("dst_cohort", "pairs"),
        )
        .groupBy("src_cohort", "dst_cohort")
        .agg(F.sum("pairs").alias("pairs"))
    )
    mixing_matrix = zero_fill_grid(pair_counts, src_cohort=COHORTS, dst_cohort=COHORTS)
    src_total, dst_total, grand_total = (
        F.sum("pairs").over(Window.partitionBy(*by))
        for by in (["src_cohort"], ["dst_cohort"], [])
    )
    return mixing_matrix.withColumns(
        {
            "share": F.try_divide("pairs", src_total),
            "expected_share": F.try_divide(dst_total, grand_total),
        }
    )
