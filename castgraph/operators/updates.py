"""Apply a change feed of upserts and deletes to the credit lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.functions.credits import extract_record_name
from castgraph.operators.frames import union_by_name
from castgraph.operators.identity import PERSON_KEY

PUT = "put"
DELETE = "delete"


def _is_valid() -> Column:
    is_known_kind = F.coalesce(F.col("change_kind").isin(PUT, DELETE), F.lit(False))
    return is_known_kind & F.col("record_text").isNotNull()


def invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the deduplicated invalid updates, each with its rejection ``reason``."""
    reason = F.when(F.col("record_text").isNull(), "no_text").otherwise("unknown_kind")
    return updates.where(~_is_valid()).distinct().withColumn("reason", reason)


def record_versions(updates: DataFrame) -> DataFrame:
    """Convert each valid update to a version of a person's record. Deletes have null text."""
    is_deleted = F.col("change_kind") == DELETE
    return updates.where(_is_valid()).select(
        "cohort",
        extract_record_name(F.col("record_text")).alias("name"),
        "update_id",
        "issued_at",
        is_deleted.alias("deleted"),
        F.when(~is_deleted, F.col("record_text")).alias("record_text"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each person's latest version by ``issued_at``, regardless of arrival order.

    Ties are broken by the highest ``update_id``.
    """
    version = F.struct("update_id", "issued_at", "deleted", "record_text")
    latest = F.max_by(version, F.struct("issued_at", "update_id")).alias("latest")
    return versions.groupBy(*PERSON_KEY).agg(latest).select(*PERSON_KEY, "latest.*")


def as_stored_records(records: DataFrame) -> DataFrame:
    """Convert list records to the storage schema, which tracks the source of each record."""
    named_records = records.withColumn(
        "name", extract_record_name(F.col("record_text"))
    )
    return _with_source(named_records, "list", "record_no")


def apply_versions(stored: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Merge each person's latest version into the stored lists as an upsert or a delete."""
    unchanged = stored.join(latest_updates.select(*PERSON_KEY), PERSON_KEY, "anti")
    return union_by_name(
        _with_source(latest_updates.where(~F.col("deleted")), "update", "update_id"),
        unchanged,
    )


def _with_source(records: DataFrame, source: str, id_column: str) -> DataFrame:
    return records.select(
        "cohort",
        F.lit(source).alias("source"),
        F.col(id_column).alias("source_id"),
        "name",
        "record_text",
    )
