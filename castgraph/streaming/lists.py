"""Streaming jobs that ingest list files and apply record updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.defaults import COHORT_NAMES
from castgraph.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    get_cleaned_credits,
    union_cohorts,
)
from castgraph.operators.frames import union_by_name
from castgraph.operators.identity import PERSON_KEY
from castgraph.operators.updates import (
    invalid_updates,
    latest_versions,
    record_versions,
)
from castgraph.sources.list_files import UTF_8, stream_records
from castgraph.sources.tables import SCHEMAS
from castgraph.streaming.base import FILES_PER_BATCH, StreamJob


class ListIngest(StreamJob):
    """Cleans list files as they arrive and upserts each person's filmography."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: CleaningRules = DEFAULT_RULES,
        encoding: str = UTF_8,
    ) -> None:
        super().__init__(spark, path)
        self._rules = rules
        self._encoding = encoding
        schema = "cohort INT, name STRING, titles ARRAY<STRING>, credits BIGINT"
        self.filmographies = self._table("filmographies", schema, PERSON_KEY)

    def watch(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream records from the text files under ``actors/`` and ``actresses/``."""
        actors, actresses = (
            stream_records(
                self.spark,
                f"{input_dir}/{name}",
                files_per_batch,
                encoding=self._encoding,
            )
            for name in COHORT_NAMES.values()
        )
        return union_cohorts(actors, actresses)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_cleaned_credits(stream_df, self._rules).select(*PERSON_KEY, "title")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        titles = F.collect_set("title").alias("titles")
        return batch_df.groupBy(*PERSON_KEY).agg(titles, F.count("*").alias("credits"))

    def store(self, batch_df: DataFrame, batch: int) -> None:
        stored_df = self.filmographies.read(
            before=batch, matching=batch_df.select(*PERSON_KEY)
        )
        titles = F.sort_array(F.array_distinct(F.flatten(F.collect_list("titles"))))
        per_person = union_by_name(batch_df, stored_df).groupBy(*PERSON_KEY)
        merged_df = per_person.agg(
            titles.alias("titles"), F.sum("credits").alias("credits")
        )
        self.filmographies.write(merged_df, batch)

    def result(self) -> DataFrame:
        return self.filmographies.read()


class RecordUpdates(StreamJob):
    """Maintains the latest version of each changed record and quarantines invalid updates.

    Deletes are kept as tombstones, so an older update that arrives late cannot restore the record.
    """

    feed_table = "record_updates"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.records = self._table(
            "records",
            "cohort INT, name STRING, update_id BIGINT, issued_at TIMESTAMP, deleted BOOLEAN, "
            "record_text STRING",
            PERSON_KEY,
        )
        self.rejected = self._table(
            "rejected", f"{SCHEMAS['record_updates']}, reason STRING", ["update_id"]
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.rejected.write(invalid_updates(batch_df), batch)
        incoming_df = record_versions(batch_df)
        stored_df = self.records.read(
            before=batch, matching=incoming_df.select(*PERSON_KEY).distinct()
        )
        self.records.write(
            latest_versions(union_by_name(incoming_df, stored_df)), batch
        )

    def result(self) -> DataFrame:
        return self.records.read()
