"""Jobs that write text output: the distance report and credit list exports of the catalogue."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from castgraph.defaults import MAX_HOPS, ORIGIN_NAME
from castgraph.operators.export import render_records
from castgraph.operators.graph import build_graph
from castgraph.operators.report import report_figures, report_lines
from castgraph.operators.traversal import labelled_distances
from castgraph.sources.list_files import RECORD_DELIMITER
from castgraph.sources.store import replace_text, write_table
from castgraph.workspace import persistent_path, stage, transient_stages


class Report(NamedTuple):
    """A written report: its figures, its lines, and the folder that holds the text."""

    figures: DataFrame
    lines: DataFrame
    folder: str


def write_report(lines: DataFrame, output_path: str) -> str:
    """Overwrite the report under ``output_path`` and return the new version's folder.

    Lines are globally sorted, so concatenating the part files in name order gives the full report.
    """
    return replace_text(lines.orderBy("line_no").select("line"), output_path)


def publish_report(
    appearances: DataFrame,
    people: DataFrame,
    output_path: str,
    origin_name: str = ORIGIN_NAME,
    max_hops: int = MAX_HOPS,
) -> Report:
    """Compute each person's distance from the origin and write the distance report.

    All intermediate tables are cleaned up except the returned ``figures`` and ``lines``.
    """
    if max_hops < 1:
        raise ValueError("A report covers at least one link.")
    spark = appearances.sparkSession
    with transient_stages(spark):
        graph = build_graph(appearances)
        distances = labelled_distances(graph, people, origin_name, max_hops)
        stats = report_figures(graph, distances, max_hops)
        stats = write_table(stats, persistent_path(spark, "figures"))
    lines = write_table(report_lines(stats, max_hops), persistent_path(spark, "lines"))
    return Report(stats, lines, write_report(lines, output_path))


def export_credit_lists(
    appearances: DataFrame, people: DataFrame, output_path: str
) -> DataFrame:
    """Write the catalogue as list files partitioned by ``cohort``, and return the records."""
    records = stage(render_records(appearances, people)).rows
    record_texts = records.select("cohort", "record_text")
    replace_text(
        record_texts, output_path, line_end=RECORD_DELIMITER, partition_by=["cohort"]
    )
    return records
