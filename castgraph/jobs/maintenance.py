"""Apply updates to the stored credit lists and refresh their distances."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from castgraph.defaults import MAX_HOPS, ORIGIN_NAME
from castgraph.operators.cleaning import DEFAULT_RULES, CleaningRules
from castgraph.operators.frames import union_by_name
from castgraph.operators.list_distances import changed_distances, record_distances
from castgraph.operators.updates import (
    apply_versions,
    as_stored_records,
    invalid_updates,
    latest_versions,
    record_versions,
)
from castgraph.sources.store import read_stored, replace_table, replacing, write_table
from castgraph.sources.tables import SCHEMAS
from castgraph.workspace import transient_stages


@dataclass(frozen=True)
class ListStore:
    """The ``records``, ``versions``, ``rejected_updates`` and ``distances`` tables under one path.

    ``versions`` holds each person's latest update, including tombstones, so the most recently
    issued change wins regardless of how updates are batched. Every step is idempotent and replaces
    its tables atomically, so an interrupted run is safe to retry.
    """

    spark: SparkSession
    path: str
    origin_name: str = ORIGIN_NAME
    max_hops: int = MAX_HOPS
    rules: CleaningRules = DEFAULT_RULES

    def table(self, name: str) -> DataFrame:
        """Read the current version of the named table."""
        if name == "distances":
            return read_stored(self.spark, f"{self.path}/distances")
        return read_stored(self.spark, f"{self.path}/lists", name)

    def load(self, records: DataFrame) -> DataFrame:
        """Load the records of both lists into one table and discard all previous updates."""
        empty_updates = self.spark.read.schema(SCHEMAS["record_updates"]).parquet()
        with replacing(self.spark, f"{self.path}/lists") as folder:
            write_table(record_versions(empty_updates), f"{folder}/versions")
            write_table(invalid_updates(empty_updates), f"{folder}/rejected_updates")
            return write_table(as_stored_records(records), f"{folder}/records")

    def merge(self, updates: DataFrame) -> DataFrame:
        """Merge updates into the store, quarantine invalid rows, and return the merged records."""
        versions = union_by_name(self.table("versions"), record_versions(updates))
        rejected = union_by_name(
            self.table("rejected_updates"), invalid_updates(updates)
        )
        with replacing(self.spark, f"{self.path}/lists") as folder:
            current_versions = write_table(
                latest_versions(versions), f"{folder}/versions"
            )
            write_table(rejected.distinct(), f"{folder}/rejected_updates")
            return write_table(
                apply_versions(self.table("records"), current_versions),
                f"{folder}/records",
            )

    def measure(self) -> DataFrame:
        """Compute and write each linked person's distance (all null if the origin is missing)."""
        records = self.table("records")
        with transient_stages(self.spark):
            distances = record_distances(
                records, self.origin_name, self.max_hops, self.rules
            )
            return replace_table(distances, f"{self.path}/distances")

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Merge updates, refresh the stored distances, and return those that changed.

        Deleting a record can lengthen any shortest path, so distances are fully recomputed.
        """
        previous_distances = self.table("distances")
        self.merge(updates)
        return changed_distances(previous_distances, self.measure())
