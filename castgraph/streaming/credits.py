"""Streaming jobs that ingest and aggregate credits, deduplicating via Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import is_valid_appearance
from castgraph.sources.tables import SCHEMAS
from castgraph.streaming.base import StreamJob

_LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"
_NUM_SALTS = 64


def _deduplicate_stream(credits: DataFrame, *key: str) -> DataFrame:
    """Emit each key once over the stream's lifetime. A salted first pass reduces hot-key skew."""
    salt = F.pmod(F.xxhash64("credit_id"), F.lit(_NUM_SALTS)).alias("salt")
    return credits.select(*key, salt).dropDuplicates().drop("salt").dropDuplicates()


class UniqueCredits(StreamJob):
    """Appends deduplicated credits enriched with name and cohort, and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, path: str, people: DataFrame) -> None:
        super().__init__(spark, path)
        self._people = people
        self.credits = self._table(
            "credits",
            "credit_id BIGINT, person_id BIGINT, title STRING, credited_at TIMESTAMP, "
            "person_name STRING, cohort INT",
        )
        self.quarantine = self._table("quarantine", SCHEMAS["appearances"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["credit_id"])

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.quarantine.write(batch_df.where(~is_valid_appearance()), batch)
        valid_df = batch_df.where(is_valid_appearance()).select(
            "credit_id", "person_id", "title", "credited_at"
        )
        self.credits.write(valid_df.join(self._people, "person_id", "left"), batch)

    def result(self) -> DataFrame:
        return self.credits.read()


class DailyActivity(StreamJob):
    """Counts credits, distinct titles and late arrivals per UTC credit date, updating past days."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.days = self._table(
            "days",
            "day DATE, credits BIGINT, titles BIGINT, late_credits BIGINT",
            ["day"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Derive the date from epoch time so that it is independent of the session time zone.
        micros = F.unix_micros("credited_at")
        micros_per_day = F.lit(24 * 60 * 60 * 1_000_000)
        day = F.date_from_unix_date(
            ((micros - F.pmod(micros, micros_per_day)) / micros_per_day).cast("int")
        )
        is_late = F.col("received_at") > F.col("credited_at") + F.expr(
            _LATE_ARRIVAL_THRESHOLD
        )
        dated_df = stream_df.where(F.col("credited_at").isNotNull()).withColumn(
            "day", day
        )
        credits = dated_df.select("day", "credit_id", is_late.alias("late"))
        return (
            union_by_name(
                credits.dropDuplicates(["credit_id"]),
                _deduplicate_stream(dated_df, "day", "title"),
            )
            .groupBy("day")
            .agg(
                F.count("credit_id").alias("credits"),
                F.count("title").alias("titles"),
                F.count_if("late").alias("late_credits"),
            )
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.days.write(batch_df, batch)

    def result(self) -> DataFrame:
        return self.days.read()


class CastSizes(StreamJob):
    """Maintains the cast size, credit count and latest credit timestamp for each title."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.titles = self._table(
            "titles",
            "title STRING, cast_size BIGINT, credits BIGINT, last_credited_at TIMESTAMP",
            ["title"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(is_valid_appearance())
        credits = valid_df.select("title", "credit_id", "credited_at").dropDuplicates(
            ["credit_id"]
        )
        return (
            union_by_name(credits, _deduplicate_stream(valid_df, "title", "person_id"))
            .groupBy("title")
            .agg(
                F.count("person_id").alias("cast_size"),
                F.count("credit_id").alias("credits"),
                F.max("credited_at").alias("last_credited_at"),
            )
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.titles.write(batch_df, batch)

    def result(self) -> DataFrame:
        return self.titles.read()
