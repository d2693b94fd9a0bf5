"""Streaming job that answers distance requests involving anchors (well-known people)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.defaults import MAX_HOPS
from castgraph.operators.graph import CastGraph
from castgraph.operators.lanes import distances_from_each
from castgraph.operators.names import build_name_index
from castgraph.operators.requests import has_unknown_name, resolve_names
from castgraph.sources.store import read_stored, replace_table
from castgraph.streaming.base import StreamJob


class RequestResponder(StreamJob):
    """Appends one answer per request. Requests without an anchor are ``deferred`` to a batch job.

    Call :meth:`prepare` before the first run, and again whenever the catalogue has changed.
    """

    feed_table = "distance_requests"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.answers = self._table(
            "answers", "request_id BIGINT, status STRING, distance INT"
        )

    def prepare(self, graph: CastGraph, people: DataFrame, anchors: DataFrame) -> None:
        """Precompute the name index and anchor distances so that requests need only lookups."""
        replace_table(build_name_index(people), f"{self.path}/directory")
        distances = distances_from_each(graph, anchors, MAX_HOPS)
        replace_table(distances, f"{self.path}/anchor_distances")

    def store(self, batch_df: DataFrame, batch: int) -> None:
        distances = read_stored(self.spark, f"{self.path}/anchor_distances")
        anchors = distances.where("distance = 0").select("person_id", "source_id")
        requests = resolve_names(
            batch_df, read_stored(self.spark, f"{self.path}/directory")
        )
        for endpoint in ("from", "to"):
            requests = requests.join(
                anchors.toDF(f"{endpoint}_id", f"{endpoint}_anchor"),
                f"{endpoint}_id",
                "left",
            )
        target_id = F.when(F.col("from_anchor").isNull(), F.col("from_id")).otherwise(
            F.col("to_id")
        )
        join_keys = {
            "source_id": F.coalesce("from_anchor", "to_anchor"),
            "person_id": target_id,
        }
        status = (
            F.when(has_unknown_name(), "unknown_name")
            .when(F.col("source_id").isNull(), "deferred")
            .when(F.col("distance").isNull(), "not_within_six")
            .otherwise("found")
        )
        answers = requests.withColumns(join_keys).join(
            distances, list(join_keys), "left"
        )
        self.answers.write(
            answers.select("request_id", status.alias("status"), "distance"), batch
        )

    def result(self) -> DataFrame:
        return self.answers.read()
