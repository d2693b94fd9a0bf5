"""Compute the distance report's metrics and format them as numbered lines of text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castgraph.defaults import ACTORS, ACTRESSES, COHORT_NAMES, ALL_COHORTS, MAX_HOPS
from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import CastGraph
from castgraph.operators.listings import count_titles
from castgraph.operators.reach import (
    bucket_ratios,
    bucket_shares,
    distance_buckets,
    numbered_roster,
    people_at_distance,
)
from castgraph.workspace import stage

_GROUP_NAMES = {ALL_COHORTS: "people", **COHORT_NAMES}


def report_figures(
    graph: CastGraph, labelled: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return report rows of ``section``, ``cohort``, ``distance``, ``name``, ``n`` and ``share``.

    The sections are:

    - ``people``: linked people per cohort and their percentage of the total.
    - ``titles``: the total number of titles.
    - ``distance``: people at each distance and their percentage of the cohort.
    - ``reach``: people within ``max_hops`` and their fraction of the cohort.
    - ``roster``: the people at exactly ``max_hops``, numbered by ``n``.

    Cohort 0 covers everyone. Where unused, ``distance`` is 0 and ``name`` is empty.
    """
    labelled = stage(labelled).rows
    # Only a few rows per cohort, so coalesce to one partition to avoid downstream shuffles.
    buckets = stage(distance_buckets(labelled, max_hops)).rows.coalesce(1)
    ratios = bucket_ratios(buckets)
    shares = bucket_shares(buckets)
    grand_total = F.max("total").over(Window.partitionBy())
    roster = numbered_roster(people_at_distance(labelled, max_hops))
    total = F.col("total")
    return union_by_name(
        _build_section(
            "people", ratios, n=total, share=F.try_divide(total * 100, grand_total)
        ),
        _build_section("titles", count_titles(graph.titles), n=F.col("n_titles")),
        _build_section("distance", shares, share=F.col("pct")),
        _build_section("reach", ratios, n=F.col("reached"), share=F.col("ratio")),
        _build_section(
            "roster",
            roster,
            distance=F.lit(max_hops),
            name=F.col("person_name"),
            n=F.col("position"),
        ),
    )


def report_lines(metrics: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Format :func:`report_figures` rows as ``line_no``, the displayed ``counts`` and ``line``."""
    section = F.col("section")
    summary = metrics.where(section != "roster").coalesce(1)
    first_reach_line = 3 + max_hops
    headings = _roster_headings(summary, max_hops, first_reach_line + len(_GROUP_NAMES))
    # Safe to broadcast: there is only one heading per cohort.
    names = metrics.where(section == "roster").join(F.broadcast(headings), "cohort")
    reach = F.format_string(
        f"Within {max_hops} links: %d %s, ratio %s",
        "n",
        _group_name(),
        _format_decimal("share", "%.4f"),
    )
    heading = F.format_string(f"The %s at distance {max_hops}:", _group_name())
    return union_by_name(
        _cohort_comparison_lines(summary.where(section.isin("people", "distance"))),
        _build_lines(
            summary.where(section == "titles"),
            F.lit(2),
            F.format_string("Titles: %d", "n"),
        ),
        _build_lines(
            summary.where(section == "reach"), first_reach_line + F.col("cohort"), reach
        ),
        _build_lines(headings, F.col("heading_no"), heading, counts=F.array()),
        _build_lines(
            names, F.col("heading_no") + F.col("n"), F.concat("n", F.lit(". "), "name")
        ),
    )


def _build_section(section: str, df: DataFrame, **overrides: Column) -> DataFrame:
    defaults = {
        "section": F.lit(section),
        "cohort": F.lit(ALL_COHORTS),
        "distance": F.lit(0),
        "name": F.lit(""),
        "n": F.lit(0),
        "share": F.lit(None).cast("double"),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns({**missing, **overrides}).select(*defaults)


def _cohort_comparison_lines(metrics: DataFrame) -> DataFrame:
    """Build the linked-people line and one line per distance, each showing both cohorts."""
    pivoted = metrics.groupBy("distance").agg(
        *(
            F.max(F.when(F.col("cohort") == cohort, F.col(metric))).alias(
                f"{name}_{metric}"
            )
            for cohort, name in _GROUP_NAMES.items()
            for metric in ("n", "share")
        )
    )
    actors, actresses = (
        F.format_string(
            f"%d {name} (%s)", f"{name}_n", _format_decimal(f"{name}_share", "%.2f%%")
        )
        for name in (COHORT_NAMES[ACTORS], COHORT_NAMES[ACTRESSES])
    )
    is_total = F.col("distance") == 0
    prefix = F.when(
        is_total, F.format_string("Linked people: %d, of whom", "people_n")
    ).otherwise(F.format_string("At distance %d:", "distance"))
    return _build_lines(
        pivoted,
        F.when(is_total, 1).otherwise(F.col("distance") + 2),
        F.format_string("%s %s and %s", prefix, actors, actresses),
        counts=F.array_compact(
            F.array(*(f"{name}_n" for name in _GROUP_NAMES.values()))
        ),
    )


def _roster_headings(summary: DataFrame, max_hops: int, first_line: int) -> DataFrame:
    """Compute the line number of each cohort's heading, offset by the preceding rosters."""
    sizes = summary.where(
        (F.col("section") == "distance") & (F.col("distance") == max_hops)
    )
    length = F.col("n") + 1
    offset = F.sum(length).over(Window.orderBy("cohort")) - length
    return sizes.select("cohort", (first_line + offset).alias("heading_no"))


def _build_lines(
    df: DataFrame, line_no: Column, line: Column, counts: Column | None = None
) -> DataFrame:
    return df.select(
        line_no.cast("bigint").alias("line_no"),
        (F.array("n") if counts is None else counts)
        .cast("array<bigint>")
        .alias("counts"),
        line.alias("line"),
    )


def _group_name() -> Column:
    return F.coalesce(
        *(F.when(F.col("cohort") == c, name) for c, name in _GROUP_NAMES.items())
    )


def _format_decimal(column: str, pattern: str) -> Column:
    return F.when(F.col(column).isNull(), "n/a").otherwise(
        F.format_string(pattern, column)
    )
