"""Publish a distance report for each month of the change feed."""

import shutil
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.defaults import ORIGIN_NAME
from castgraph.jobs.maintenance import ListStore
from castgraph.jobs.reports import publish_report
from castgraph.operators.frames import union_by_name
from castgraph.operators.identity import PERSON_KEY, catalogue_from_records
from castgraph.operators.updates import record_versions
from castgraph.sources.filesystem import (
    create_file,
    qualify_path,
    glob_paths,
    open_file,
)
from castgraph.sources.store import BatchTable, current_folder
from castgraph.workspace import stage, transient_stages

LATEST_REPORT = "actors.txt"

_FIGURES = "edition DATE, cohort INT, distance INT, n BIGINT, linked BIGINT, pct DOUBLE"
_MICROS_PER_DAY = 86_400_000_000


class _CatalogueSnapshots:
    """Snapshots of a store's people and appearances as ``updates`` are applied.

    Most people are never updated, so their records are cleaned and assigned ids once, then reused
    across editions.
    """

    def __init__(self, store: ListStore, updates: DataFrame) -> None:
        self._store = store
        updated_keys = stage(
            record_versions(updates).select(PERSON_KEY).distinct()
        ).rows
        base_records = store.table("records").where("source = 'list'")
        flagged = base_records.join(
            updated_keys.withColumn("named", F.lit(True)), PERSON_KEY, "left"
        )
        flagged = stage(flagged).rows
        self._replaceable = stage(flagged.where("named").drop("named")).rows
        self._steady = [
            stage(df).rows for df in _build_catalogue(flagged.where("named IS NULL"), 0)
        ]

    def of(self, records: DataFrame) -> list[DataFrame]:
        """Return ``people`` and ``appearances`` for the store's current records."""
        not_yet_updated = self._replaceable.join(
            self._store.table("versions"), PERSON_KEY, "anti"
        )
        delta = _build_catalogue(
            union_by_name(records.where("source = 'update'"), not_yet_updated), 1
        )
        return [union_by_name(*dfs) for dfs in zip(self._steady, delta, strict=True)]


def _build_catalogue(records: DataFrame, parity: int) -> tuple[DataFrame, DataFrame]:
    """Build a catalogue with only even or only odd ids. Lower cohorts always get smaller ids."""
    person_id = F.expr(
        f"shiftleft(bigint(nvl(cohort, 0)), 32) + 2 * person_id + {parity}"
    )
    return catalogue_from_records(records, renumbered=person_id)


@dataclass(frozen=True)
class MonthlyReports:
    """Monthly ``report-YYYY-MM`` editions in one folder, with the latest copied to ``actors.txt``.

    Each report's ``CURRENT`` pointer identifies the folder whose part files, sorted by name, make
    up its text. Each run writes ``actors.txt`` once, from the last complete edition.

    An edition is committed once its statistics are written, and is never rewritten. An interrupted
    run is therefore safe to retry, and later runs add only new months. Late-arriving updates for a
    published month take effect in the next edition.
    """

    spark: SparkSession
    path: str
    origin_name: str = ORIGIN_NAME

    def publish(self, records: DataFrame, updates: DataFrame) -> DataFrame:
        """Apply updates by UTC arrival month and publish a report after each month.

        Returns one row per edition, cohort and distance, with the person count ``n``, the cohort's
        total ``linked`` people, and the percentage ``pct``. Fails if an edition lacks the origin.
        """
        stats_table = BatchTable(self.spark, f"{self.path}/figures", _FIGURES)
        store = ListStore(self.spark, self.path, self.origin_name)
        last_published = stats_table.last_batch()
        if last_published < 0:
            store.load(records)
        months = sorted(
            month for (month,) in updates.select(_arrival_month()).distinct().collect()
        )
        pending = [month for month in months if _number(month) > last_published]
        try:
            with transient_stages(self.spark):
                snapshots = _CatalogueSnapshots(store, updates) if pending else None
                for month in pending:
                    in_batch = (
                        _arrival_month() <= month
                        if month == pending[0]
                        else _arrival_month() == month
                    )
                    merged = store.merge(updates.where(in_batch))
                    stats_table.write(
                        self._report(snapshots, merged, month), _number(month)
                    )
                    last_published = _number(month)
        finally:
            # Run even with no pending months: the previous run may have stopped before this step.
            if last_published >= 0:
                self._publish_latest(_month_index_to_date(last_published))
        return stats_table.read()

    def _edition_path(self, month: date) -> str:
        return f"{self.path}/report-{month:%Y-%m}"

    def _publish_latest(self, month: date) -> None:
        path = self._edition_path(month)
        # Skip single-file editions, which were published together with their actors.txt.
        if glob_paths(self.spark, f"{path}.txt") and not glob_paths(self.spark, path):
            return
        part_paths = glob_paths(
            self.spark, f"{current_folder(self.spark, path)}/part-*"
        )
        _concatenate(
            part_paths, f"{qualify_path(self.spark, self.path)}/{LATEST_REPORT}"
        )

    def _report(
        self, snapshots: _CatalogueSnapshots, records: DataFrame, month: date
    ) -> DataFrame:
        path = self._edition_path(month)
        with transient_stages(self.spark):
            people, appearances = snapshots.of(records)
            report = publish_report(appearances, people, path, self.origin_name)
        totals = report.figures.where("section = 'people'").selectExpr(
            "cohort", "n AS linked"
        )
        return (
            report.figures.where("section = 'distance'")
            .join(totals, "cohort")
            .select(F.lit(month), "cohort", "distance", "n", "linked", "share")
            .toDF("edition", "cohort", "distance", "n", "linked", "pct")
        )


def _arrival_month() -> Column:
    """Return the first day of the arrival month in UTC, regardless of the session time zone."""
    epoch_day = F.floor(F.unix_micros("received_at") / _MICROS_PER_DAY).cast("int")
    return F.trunc(F.date_from_unix_date(epoch_day), "month")


def _number(month: date) -> int:
    return 12 * month.year + month.month


def _month_index_to_date(number: int) -> date:
    year, month = divmod(number - 1, 12)
    return date(year, month + 1, 1)


def _concatenate(part_paths: list[str], name: str) -> None:
    with create_file(name) as output_file:
        for part_path in part_paths:
            with open_file(part_path) as part_file:
                shutil.copyfileobj(part_file, output_file)
