"""Intermediate results of the distance job on the two credit lists, one DataFrame per step.

Use these to debug an unexpected report by tracing where a person or title was dropped or added.
"""

from pyspark.sql import DataFrame, SparkSession

from castgraph.defaults import ACTORS, ACTRESSES
from castgraph.jobs import reports
from castgraph.operators import (
    cleaning,
    graph,
    identity,
    listings,
    reach,
    report,
    traversal,
)
from castgraph.plans.inputs import read_list_records, origin_name
from castgraph.sources.tables import read_table
from castgraph.workspace import scratch_path, stage

_PROFILE = ["cohort", "record_no", "name", "credits"]


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record on tabs into a name and fields."""
    return cleaning.split_records(read_list_records(spark, data_dir)).select(_PROFILE)


def drop_empty_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove empty fields from each record, leaving its credits."""
    return cleaning.drop_empty_credits(split_records(spark, data_dir))


def exclude_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove series credits from each record."""
    return cleaning.exclude_series(drop_empty_credits(spark, data_dir))


def filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each record's non-series credits by year."""
    return cleaning.filter_years(exclude_series(spark, data_dir))


def drop_creditless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with no credits left after the series and year filters."""
    return cleaning.drop_records_without_credits(filter_years(spark, data_dir))


def extract_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-series credit with the year used to filter it."""
    credits = cleaning.extract_years(exclude_series(spark, data_dir))
    return credits.select("cohort", "record_no", "name", "credit", "year")


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's retained credits with their normalized title keys."""
    return cleaning.normalize_titles(drop_creditless(spark, data_dir))


def tag_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the filmographies from the actors list with their cohort."""
    return cleaning.tag_cohort(
        _load_filmographies(spark, data_dir, "actor_records"), ACTORS
    )


def union_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the filmographies from both lists without merging records for the same person."""
    return cleaning.union_cohorts(
        _load_filmographies(spark, data_dir, "actor_records"),
        _load_filmographies(spark, data_dir, "actress_records"),
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a person ID to each (cohort, name) pair."""
    return identity.assign_ids(
        identity.stage_filmographies(read_list_records(spark, data_dir))
    )


def people_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension table mapping each person ID to a name and cohort."""
    return identity.people_dimension(assign_ids(spark, data_dir))


def lookup_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the origin's person ID."""
    return identity.lookup_seed(people_dimension(spark, data_dir), origin_name(spark))


def encode_filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retained record's titles keyed by person ID."""
    filmographies = identity.stage_filmographies(read_list_records(spark, data_dir))
    return identity.encode_filmographies(
        filmographies, identity.assign_ids(filmographies)
    )


def explode_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode filmographies into one (person_id, title) row per retained credit."""
    return identity.explode_appearances(encode_filmographies(spark, data_dir))


def count_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct titles that remain after cleaning."""
    return listings.count_titles(
        cleaning.get_cleaned_credits(read_list_records(spark, data_dir))
    )


def init_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize each linked person's distance: 0 for the origin, null for everyone else."""
    network, people = _load_graph_and_people(spark, data_dir)
    return traversal.init_distances(
        network, identity.lookup_seed(people, origin_name(spark))
    )


def expand_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-hop candidates: distance 1 for each cast membership in the origin's titles."""
    network, people = _load_graph_and_people(spark, data_dir)
    seed = identity.lookup_seed(people, origin_name(spark))
    return traversal.expand_frontier(network, traversal.init_frontier(seed), at_most=1)


def merge_min_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all linked people after one hop, with the origin at 0 and their collaborators at 1."""
    network, people = _load_graph_and_people(spark, data_dir)
    distances = traversal.init_distances(
        network, identity.lookup_seed(people, origin_name(spark))
    )
    candidates = traversal.expand_frontier(network, distances.dropna(), at_most=1)
    return traversal.merge_min_distances(distances, candidates)


def shortest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path distance for each person ID within six hops of the origin."""
    network, people = _load_graph_and_people(spark, data_dir)
    return traversal.hops_from(
        network, identity.find_origin(people, origin_name(spark))
    )


def label_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked person's ID, name, cohort and distance."""
    return traversal.labelled_distances(
        *_load_graph_and_people(spark, data_dir), origin_name(spark)
    )


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the labelled distances to the actresses cohort."""
    return reach.select_cohort(label_distances(spark, data_dir), ACTRESSES)


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per cohort at each distance from one to six."""
    return reach.distance_histogram(label_distances(spark, data_dir))


def people_at_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people exactly six hops from the origin."""
    return reach.people_at_distance(label_distances(spark, data_dir))


def numbered_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the people six hops from the origin in name order within each cohort."""
    return reach.numbered_roster(people_at_distance(spark, data_dir))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the distance report for the credit lists as numbered lines."""
    network, people = _load_graph_and_people(spark, data_dir)
    distances = traversal.labelled_distances(network, people, origin_name(spark))
    metrics = report.report_figures(network, distances)
    return report.report_lines(stage(metrics).rows)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distance report and read its text back from the output files."""
    lines = stage(report_lines(spark, data_dir)).rows
    return spark.read.text(
        reports.write_report(lines, scratch_path(spark, "report"))
    ).toDF("line")


def _load_filmographies(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    cleaned = cleaning.clean_records(read_table(spark, data_dir, table))
    return cleaning.drop_records_without_credits(cleaned).select(
        "record_no", "name", "titles"
    )


def _load_graph_and_people(
    spark: SparkSession, data_dir: str
) -> tuple[graph.CastGraph, DataFrame]:
    people, appearances = identity.catalogue_from_records(
        read_list_records(spark, data_dir)
    )
    return graph.build_graph(appearances), people
