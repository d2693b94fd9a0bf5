"""Queries on free-text names and titles, and on user-submitted distance requests."""

from pyspark.sql import DataFrame, SparkSession

from castgraph.jobs import preparation
from castgraph.learning import merge_rules
from castgraph.operators import names, requests
from castgraph.plans.inputs import load_catalogue_graph
from castgraph.sources.tables import read_table
from castgraph.workspace import scratch_path


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map a title's spelling variants, which split its cast, to the canonical spelling."""
    return names.title_spelling_variants(read_table(spark, data_dir, "appearances"))


def curate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the casts with one spelling and year per work, dropping invalid credits."""
    appearances, people = (
        read_table(spark, data_dir, name) for name in ("appearances", "people")
    )
    return preparation.curate_catalogue(
        appearances, people, scratch_path(spark, "catalogue")
    )


def score_merge_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of twelve rules for merging entries with the same name."""
    people = read_table(spark, data_dir, "people")
    return merge_rules.score_merge_rules(load_catalogue_graph(spark, data_dir), people)


def resolve_request_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's names to person IDs, identifying unknown or ambiguous names."""
    name_index = names.build_name_index(read_table(spark, data_dir, "people"))
    return requests.resolve_names(
        read_table(spark, data_dir, "distance_requests"), name_index
    )


def suggest_request_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best fuzzy match for each requested name that has no exact match."""
    requested_names = requests.get_requested_names(
        read_table(spark, data_dir, "distance_requests")
    )
    return names.suggest_names(requested_names, read_table(spark, data_dir, "people"))


def request_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in hops between the two people in each request."""
    resolved = resolve_request_names(spark, data_dir)
    return requests.answer_requests(load_catalogue_graph(spark, data_dir), resolved)


def anchor_distance_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each request's distance using only anchor distances."""
    resolved = resolve_request_names(spark, data_dir)
    anchors = read_table(spark, data_dir, "anchors")
    return requests.bound_request_distances(
        load_catalogue_graph(spark, data_dir), resolved, anchors
    )
