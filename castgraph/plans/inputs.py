"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from castgraph.defaults import ORIGIN_NAME
from castgraph.operators.cleaning import union_cohorts
from castgraph.operators.graph import CastGraph, build_graph
from castgraph.operators.identity import find_origin
from castgraph.sources.tables import read_table

ORIGIN_SETTING = "spark.castgraph.origin"


def origin_name(spark: SparkSession) -> str:
    """Return the name of the person from whom the session's queries measure distances."""
    return spark.conf.get(ORIGIN_SETTING, ORIGIN_NAME)


def read_list_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the actor and actress records, tagging each with its ``cohort``."""
    return union_cohorts(
        read_table(spark, data_dir, "actor_records"),
        read_table(spark, data_dir, "actress_records"),
    )


def load_catalogue_graph(spark: SparkSession, data_dir: str) -> CastGraph:
    """Build the graph from all appearances in the catalogue."""
    return build_graph(read_table(spark, data_dir, "appearances"))


def find_catalogue_origin(spark: SparkSession, data_dir: str) -> int:
    """Look up the origin's person ID in the catalogue."""
    return find_origin(read_table(spark, data_dir, "people"), origin_name(spark))


def load_graph_and_origin(spark: SparkSession, data_dir: str) -> tuple[CastGraph, int]:
    """Return the catalogue graph and origin ID. A missing origin fails before the graph is built."""
    origin = find_catalogue_origin(spark, data_dir)
    return load_catalogue_graph(spark, data_dir), origin
