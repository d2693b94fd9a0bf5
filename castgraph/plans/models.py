"""Queries that fit a model to the catalogue and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from castgraph.learning import (
    career_types,
    duplicates,
    embeddings,
    forecasts,
    recommendations,
    years,
)
from castgraph.operators.graph import build_graph
from castgraph.plans.inputs import load_catalogue_graph, load_graph_and_origin
from castgraph.sources.tables import read_table


def predict_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each person is to appear again within three years, using titles up to 2015."""
    return forecasts.predict_active_people(load_catalogue_graph(spark, data_dir))


def predict_repeat_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each pair is to co-star again within three years, using titles up to 2015."""
    return forecasts.predict_repeat_collaborations(
        load_catalogue_graph(spark, data_dir)
    )


def predict_new_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's ten most likely first-time collaborators, using titles up to 2015."""
    return recommendations.predict_new_collaborators(
        load_catalogue_graph(spark, data_dir)
    )


def recommend_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the newest member of each large enough cast and return the top ten candidates."""
    appearances = read_table(spark, data_dir, "appearances")
    train, holdout = recommendations.hold_out_newest_members(appearances)
    return recommendations.recommend_cast(build_graph(train), holdout.select("title"))


def estimate_title_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's year from its cast's careers, so undated titles need not be dropped."""
    return years.estimate_title_years(load_catalogue_graph(spark, data_dir))


def person_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional embedding per person that places collaborators close together."""
    return embeddings.embed_people(load_catalogue_graph(spark, data_dir))


def career_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person to one of five career clusters."""
    return career_types.cluster_careers(read_table(spark, data_dir, "appearances"))


def resolve_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge IDs that refer to the same person and recompute distances from the origin."""
    graph, origin = load_graph_and_origin(spark, data_dir)
    return duplicates.compute_merged_distances(
        graph, read_table(spark, data_dir, "people"), origin
    )
