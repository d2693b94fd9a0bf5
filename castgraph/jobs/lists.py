"""Jobs that process the two credit lists. Each overwrites the output of its previous run."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from castgraph.defaults import MAX_HOPS, ORIGIN_NAME
from castgraph.jobs.reports import publish_report
from castgraph.operators.audit import find_invalid_records
from castgraph.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    count_credits,
    union_cohorts,
)
from castgraph.operators.frames import symmetrize_pairs
from castgraph.operators.graph import build_graph
from castgraph.operators.identity import catalogue_from_records
from castgraph.operators.list_distances import record_distances
from castgraph.operators.listings import list_links
from castgraph.sources.list_files import UTF_8, scan_records
from castgraph.sources.store import replace_table, replacing, write_table
from castgraph.workspace import transient_stages


class StoredGraph(NamedTuple):
    """The tables written by :func:`build_collaboration_graph`."""

    people: DataFrame
    appearances: DataFrame
    edges: DataFrame

    def named_edges(self) -> DataFrame:
        """Return the edges with each endpoint's id replaced by its cohort and name."""
        edges = self.edges
        for endpoint in ("src", "dst"):
            names = self.people.select("person_id", "cohort", "person_name")
            edges = edges.join(
                names.toDF(endpoint, f"{endpoint}_cohort", f"{endpoint}_name"), endpoint
            )
        return edges.select(
            "src_cohort", "src_name", "dst_cohort", "dst_name", "shared_titles"
        )


def read_lists(
    spark: SparkSession, actors_path: str, actresses_path: str, encoding: str = UTF_8
) -> DataFrame:
    """Read both credit lists and tag each record with its ``cohort``."""
    actors, actresses = (
        scan_records(spark, path, encoding=encoding).select("record_text")
        for path in (actors_path, actresses_path)
    )
    return union_cohorts(actors, actresses)


def run_distance_report(
    spark: SparkSession,
    actors_path: str,
    actresses_path: str,
    origin_name: str,
    output_path: str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    max_hops: int = MAX_HOPS,
    encoding: str = UTF_8,
) -> DataFrame:
    """Write the distance report from the raw credit lists and return its statistics.

    Fails before writing anything if no person named ``origin_name`` has a credit after cleaning.
    """
    records = read_lists(spark, actors_path, actresses_path, encoding)
    with transient_stages(spark):
        people, appearances = catalogue_from_records(records, rules)
        return publish_report(
            appearances, people, output_path, origin_name, max_hops
        ).figures


def ingest_credit_lists(
    spark: SparkSession,
    actors_path: str,
    actresses_path: str,
    output_path: str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    encoding: str = UTF_8,
) -> DataFrame:
    """Write counts of cleaned credits per person and title, and return the stored table."""
    records = read_lists(spark, actors_path, actresses_path, encoding)
    return replace_table(count_credits(records, rules), output_path)


def build_collaboration_graph(
    spark: SparkSession,
    actors_path: str,
    actresses_path: str,
    output_path: str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    encoding: str = UTF_8,
) -> StoredGraph:
    """Write the ``people``, ``appearances`` and ``edges`` tables for downstream jobs.

    Ids depend on the input lists, so all three tables are replaced atomically.
    """
    records = read_lists(spark, actors_path, actresses_path, encoding)
    with transient_stages(spark), replacing(spark, output_path) as folder:
        people, appearances = catalogue_from_records(records, rules)
        people = write_table(people, f"{folder}/people")
        appearances = write_table(appearances.distinct(), f"{folder}/appearances")
        edges = symmetrize_pairs(list_links(build_graph(appearances).linked().rows))
        return StoredGraph(people, appearances, write_table(edges, f"{folder}/edges"))


def write_distances(
    spark: SparkSession,
    actors_path: str,
    actresses_path: str,
    output_path: str,
    *,
    origin_name: str = ORIGIN_NAME,
    max_hops: int = MAX_HOPS,
    rules: CleaningRules = DEFAULT_RULES,
    encoding: str = UTF_8,
) -> DataFrame:
    """Write each linked person's distance. Fails before writing if the origin is missing."""
    records = read_lists(spark, actors_path, actresses_path, encoding)
    with transient_stages(spark):
        distances = record_distances(
            records, origin_name, max_hops, rules, origin_required=True
        )
        return replace_table(distances, output_path)


def quarantine_credits(records: DataFrame, output_path: str) -> DataFrame:
    """Write malformed records and credits with rejection reasons, and return the stored table."""
    return replace_table(find_invalid_records(records), output_path)
