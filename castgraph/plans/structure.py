"""Queries on the catalogue's graph structure: components, communities, k-cores and centrality."""

from pyspark.sql import DataFrame, SparkSession

from castgraph.operators import (
    centrality,
    chains,
    communities,
    components,
    cores,
    triangles,
)
from castgraph.plans.inputs import load_catalogue_graph, load_graph_and_origin
from castgraph.sources.tables import read_table


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person to a connected component."""
    return components.connected_components(load_catalogue_graph(spark, data_dir))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of people who mostly work together, such as troupes or regional groups."""
    return communities.find_communities(load_catalogue_graph(spark, data_dir))


def strongest_tie_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximum spanning forest, weighted by collaboration strength."""
    return components.strongest_tie_forest(load_catalogue_graph(spark, data_dir))


def person_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank as a measure of influence."""
    return centrality.pagerank(load_catalogue_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's k-core number, which separates the dense core from the periphery."""
    return cores.core_numbers(load_catalogue_graph(spark, data_dir))


def anchor_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute betweenness centrality over shortest paths from the anchors to everyone else."""
    anchors = read_table(spark, data_dir, "anchors")
    return centrality.betweenness(load_catalogue_graph(spark, data_dir), anchors)


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's local clustering coefficient."""
    return triangles.clustering_coefficients(load_catalogue_graph(spark, data_dir))


def cut_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articulation points: people whose removal disconnects others from the origin."""
    return chains.find_articulation_points(*load_graph_and_origin(spark, data_dir))
