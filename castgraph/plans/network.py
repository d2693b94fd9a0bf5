"""Queries on the catalogue's collaboration network."""

from pyspark.sql import DataFrame, SparkSession

from castgraph.jobs import reports
from castgraph.operators import listings, network, partners, reach
from castgraph.plans.inputs import load_catalogue_graph
from castgraph.sources.tables import read_table
from castgraph.workspace import scratch_path


def title_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each title to its cast members."""
    return listings.title_casts(read_table(spark, data_dir, "appearances"))


def collaborator_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts for every ordered pair of people who share a title."""
    return listings.collaborator_pairs(read_table(spark, data_dir, "appearances"))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each person's distinct collaborators into an adjacency list."""
    return listings.adjacency_lists(load_catalogue_graph(spark, data_dir))


def title_cast_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's cast in pages of 100, keeping row size bounded for large casts."""
    return listings.title_cast_pages(read_table(spark, data_dir, "appearances"))


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacency lists in pages of 100, keeping row size bounded for high-degree nodes."""
    return listings.adjacency_pages(load_catalogue_graph(spark, data_dir))


def anchor_ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges in the ego network of each anchor (well-known person)."""
    anchors = read_table(spark, data_dir, "anchors")
    return listings.ego_networks(load_catalogue_graph(spark, data_dir), anchors)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact graph size statistics, including the maximum cast size and degree."""
    return network.graph_summary(load_catalogue_graph(spark, data_dir))


def cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked people per cohort, with each cohort's percentage of all linked people."""
    linked = load_catalogue_graph(spark, data_dir).linked().people()
    return reach.cohort_totals(
        read_table(spark, data_dir, "people").join(linked, "person_id")
    )


def career_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one career summary per person, including people excluded from the graph."""
    appearances = read_table(spark, data_dir, "appearances")
    return network.career_summaries(appearances, read_table(spark, data_dir, "people"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by degree, with the share of people at or above each degree."""
    return network.degree_distribution(load_catalogue_graph(spark, data_dir))


def most_connected_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten people by collaborator count for each year and cohort."""
    people = read_table(spark, data_dir, "people")
    return network.most_connected_per_year(
        load_catalogue_graph(spark, data_dir), people
    )


def yearly_network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles, debuts, and new and repeat collaborations by year."""
    return network.yearly_growth(load_catalogue_graph(spark, data_dir))


def cohort_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collaboration rates within and across cohorts with those expected by chance."""
    people = read_table(spark, data_dir, "people")
    return network.cohort_mixing(load_catalogue_graph(spark, data_dir), people)


def top_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's three most frequent collaborators."""
    return partners.top_collaborators(load_catalogue_graph(spark, data_dir))


def title_cast_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs sharing at least three people, such as sequels or a troupe's works."""
    return partners.title_cast_overlap(load_catalogue_graph(spark, data_dir))


def recurring_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of three people who appear together in at least three titles."""
    return partners.recurring_trios(load_catalogue_graph(spark, data_dir))


def collaborator_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new collaborators per person, ranked by mutual repeat collaborators."""
    return partners.suggest_collaborators(load_catalogue_graph(spark, data_dir))


def similar_filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of people whose titles have high Jaccard similarity, such as double acts."""
    return partners.similar_filmographies(load_catalogue_graph(spark, data_dir))


def export_credit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as credit list files and return the records written."""
    appearances = read_table(spark, data_dir, "appearances")
    people = read_table(spark, data_dir, "people")
    return reports.export_credit_lists(
        appearances, people, scratch_path(spark, "export")
    )
