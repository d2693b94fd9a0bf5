"""Queries on graph distances from the origin and from anchors (well-known people)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.defaults import FIRST_YEAR, LAST_YEAR, MAX_HOPS
from castgraph.functions.credits import is_series
from castgraph.jobs.reports import publish_report
from castgraph.jobs.resumable import ResumableSearch
from castgraph.operators import (
    centrality,
    chains,
    diameter,
    reach,
    relaxation,
    spread,
    traversal,
)
from castgraph.operators.graph import build_graph
from castgraph.plans.inputs import (
    load_catalogue_graph,
    find_catalogue_origin,
    load_graph_and_origin,
    origin_name,
)
from castgraph.sources.tables import read_table
from castgraph.workspace import scratch_path

WINDOW_LAST_YEARS = range(2011, 2019)


def distance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each cohort at one to six hops from the origin."""
    return reach.distance_shares(_load_labelled_distances(spark, data_dir))


def reach_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of people within six hops of the origin, overall and per cohort."""
    return reach.reach_ratios(_load_labelled_distances(spark, data_dir)).drop("cohort")


def distance_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people exactly six hops from the origin, numbered within each cohort."""
    return reach.numbered_roster(
        reach.people_at_distance(_load_labelled_distances(spark, data_dir))
    )


def distance_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue's distance report and return its lines."""
    appearances = read_table(spark, data_dir, "appearances")
    people = read_table(spark, data_dir, "people")
    output_path = scratch_path(spark, "report")
    return publish_report(appearances, people, output_path, origin_name(spark)).lines


def resumable_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's distance in two runs, the second resuming from a checkpoint."""
    appearances = read_table(spark, data_dir, "appearances")
    people = read_table(spark, data_dir, "people")
    checkpoint_path = scratch_path(spark, "search")
    ResumableSearch(appearances, people, checkpoint_path, origin_name(spark)).advance(
        MAX_HOPS // 2
    )
    return ResumableSearch(
        appearances, people, checkpoint_path, origin_name(spark)
    ).finish(MAX_HOPS)


def frontier_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-hop frontier statistics for the search from the origin."""
    return spread.frontier_growth(*load_graph_and_origin(spark, data_dir))


def reach_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's unbounded distance and any reason the six-hop report excludes them."""
    graph, origin = load_graph_and_origin(spark, data_dir)
    return traversal.reach_status(graph, read_table(spark, data_dir, "people"), origin)


def shortest_path_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shortest path of people and shared titles from the origin to each person reached."""
    return chains.shortest_paths(*load_graph_and_origin(spark, data_dir))


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct shortest paths from the origin to each person."""
    return centrality.shortest_chain_counts(*load_graph_and_origin(spark, data_dir))


def title_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's distance from the origin and its cast member nearest to the origin."""
    return chains.title_distances(*load_graph_and_origin(spark, data_dir))


def distances_by_year_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance histogram for sliding six-year windows of non-series titles."""
    origin = find_catalogue_origin(spark, data_dir)
    films = read_table(spark, data_dir, "appearances").where(~is_series(F.col("title")))
    window_years = LAST_YEAR - FIRST_YEAR + 1
    return spread.distances_by_year_window(
        build_graph(films), origin, WINDOW_LAST_YEARS, window_years
    )


def distances_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distances before and after removing the top one percent of people by degree."""
    return spread.distances_without_hubs(*load_graph_and_origin(spark, data_dir))


def tie_strength_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted distances from the origin, where frequent co-stars are closer."""
    return relaxation.tie_strength_distances(*load_graph_and_origin(spark, data_dir))


def earliest_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's earliest arrival year over time-respecting paths from the origin."""
    return relaxation.earliest_reach(*load_graph_and_origin(spark, data_dir))


def diameter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds, at most two apart, on the diameter of the origin's connected component."""
    return diameter.diameter_bounds(*load_graph_and_origin(spark, data_dir))


def nearest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's nearest anchor."""
    anchors = read_table(spark, data_dir, "anchors")
    return traversal.nearest_anchor(load_catalogue_graph(spark, data_dir), anchors)


def anchor_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reachability and closeness centrality metrics for each anchor."""
    anchors = read_table(spark, data_dir, "anchors")
    return spread.anchor_closeness(load_catalogue_graph(spark, data_dir), anchors)


def copurchase_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances in a co-purchase graph that links customers who ordered the same part."""
    purchases = read_table(spark, data_dir, "lineitem").join(
        read_table(spark, data_dir, "orders"),
        F.col("l_orderkey") == F.col("o_orderkey"),
    )
    graph = build_graph(purchases, member="o_custkey", group="l_partkey")
    return traversal.distances_from_smallest_member(graph).toDF(
        "customer_id", "distance"
    )


def _load_labelled_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    people = read_table(spark, data_dir, "people")
    graph = load_catalogue_graph(spark, data_dir)
    return traversal.labelled_distances(graph, people, origin_name(spark))
