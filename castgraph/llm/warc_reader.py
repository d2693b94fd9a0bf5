"""Read WARC archives in parallel splits by verifying the chain of record boundaries.

A payload can contain arbitrary bytes, including whole WARC records, so a task cannot identify
record boundaries from its split alone. Instead it emits every *candidate* with its successor's
offset. A candidate is a real record if and only if it is reachable from the start of the file.
Reachability is computed by pointer jumping: first within each task, then across a file's splits
in a logarithmic number of joins.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.llm.warc_records import (
    BLANK_LINE,
    PAGE_ID_FIELD,
    ArchiveSplit,
    Record,
    base32,
)
from castgraph.operators.joins import ReusableJoinTable, shuffle_partitions
from castgraph.sources.filesystem import qualify_path, open_file
from castgraph.tasks import Batches, map_batches, iter_rows

SPLIT_BYTES = 4 << 20

_SPLITS_PER_TASK = 32
_CANDIDATES_SCHEMA = "file STRING, offset BIGINT, successor BIGINT, exit BIGINT"
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, one row per record.

    Returns ``file``, ``offset``, ``record_id``, ``record_type``, ``url``, ``date``, ``page_id``,
    ``refers_to_record``, the ``payload`` without HTTP headers, and ``payload_digest``, the base32
    SHA-1 of the payload as read. Missing fields are null, and a revisit's payload is empty.

    If a file is corrupt or truncated, ``strict`` raises a ValueError; otherwise its records up to
    the first invalid one are returned. An empty file or folder produces no rows.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = materialise_and_free_shuffles(
        reader.load(qualify_path(spark, path))
        .where("length > 0")
        .select("path", "length"),
        splits=F.sum(F.ceil(F.col("length") / split_bytes)),
        longest=F.max(F.ceil(F.col("length") / split_bytes)),
    )
    n_splits = files.metrics["splits"] or 1
    n_partitions = max(
        min(n_splits, shuffle_partitions(spark)), n_splits // _SPLITS_PER_TASK
    )
    file_sizes = files.rows.toDF("file", "size")
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    )
    splits = file_sizes.withColumn("start", split_starts).select(
        "file", "start", F.least(F.col("start") + split_bytes, "size").alias("stop")
    )
    candidates = materialise_and_free_shuffles(
        map_batches(
            splits.repartition(n_partitions), _find_candidates, _CANDIDATES_SCHEMA
        )
    )
    spans = _find_reachable_spans(candidates.rows, files.metrics["longest"] or 1)
    candidates.discard()
    if strict:
        _validate_archives_complete(file_sizes, spans)
    files.discard()
    records = map_batches(
        spans.repartition(n_partitions), _read_spans, from_arrow_schema(_RECORDS_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill in ``columns`` for each revisit from the response it refers to.

    Returns one row per response and revisit, with ``page_id``, ``record_type``, ``columns`` and
    ``refers_to``, the page id of a revisit's original response. Unmatched revisits get nulls.
    """
    is_response = F.col("record_type") == "response"
    join_key = F.when(is_response, F.col("record_id")).otherwise(
        F.col("refers_to_record")
    )
    keyed_records = materialise_and_free_shuffles(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            "page_id",
            "record_type",
            *columns,
            F.coalesce(join_key, F.lit("")).alias("target"),
        )
    ).rows
    revisits = keyed_records.where(~is_response).select(
        "page_id", "record_type", "target"
    )
    responses = keyed_records.where(is_response)
    originals = responses.select(
        "target", *columns, F.col("page_id").alias("refers_to")
    )
    referenced = revisits.select("target").distinct().join(originals, "target", "left")
    resolved = ReusableJoinTable(revisits, "target").join_salted(
        referenced.dropDuplicates(["target"])
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("target")


def _find_candidates(batches: Batches) -> Batches:
    """Yield each candidate's offset, successor and the ``exit`` where its chain leaves the split."""
    for file_path, split, _, _ in _open_splits(batches):
        parsed = (
            (offset, split.record_at(offset, with_block=False))
            for offset in split.magic_offsets()
        )
        edges = np.array(
            [(offset, record.successor) for offset, record in parsed if record],
            np.int64,
        )
        if not len(edges):
            continue
        offsets, successors = edges.T
        next_indices = np.searchsorted(offsets, successors) % len(offsets)
        tail_indices = np.where(
            offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            tail_indices = tail_indices[tail_indices]
        columns = [
            pa.repeat(file_path, len(offsets)),
            offsets,
            successors,
            successors[tail_indices],
        ]
        yield pa.record_batch(columns, names=["file", "offset", "successor", "exit"])


def _find_reachable_spans(candidates: DataFrame, max_splits_per_file: int) -> DataFrame:
    """Return ``file``, ``start`` and ``stop`` for each split's span of reachable records, if any."""
    edges = candidates.select("file", "offset", "exit")
    exits = edges.select("file", F.col("exit").alias("offset"))
    roots = edges.where("offset = 0").select("file", "offset")
    # A split's first record must be at the start of the file or at an earlier split's exit offset.
    entry_points = materialise_and_free_shuffles(
        edges.join(exits.union(roots).distinct(), ["file", "offset"])
    )
    stages = [entry_points]
    pointers = entry_points.rows.withColumn("reached", F.col("offset") == 0)
    for _ in range((max_splits_per_file - 1).bit_length()):
        reached_exits = pointers.where("reached").select("file", "exit", "reached")
        next_hops = pointers.select("file", "offset", "exit")
        doubled_pointers = (
            pointers.join(
                reached_exits.toDF("file", "offset", "landed"),
                ["file", "offset"],
                "left",
            )
            .join(next_hops.toDF("file", "exit", "further"), ["file", "exit"], "left")
            .select(
                "file",
                "offset",
                "further",
                F.col("reached") | F.col("landed").isNotNull(),
            )
        )
        stages.append(
            materialise_and_free_shuffles(
                doubled_pointers.toDF("file", "offset", "exit", "reached")
            )
        )
        pointers = stages[-1].rows
    reachable_entries = entry_points.rows.join(
        pointers.where("reached"), ["file", "offset"], "left_semi"
    )
    spans = materialise_and_free_shuffles(
        reachable_entries.toDF("file", "start", "stop")
    )
    for stage in stages:
        stage.discard()
    return spans.rows


def _validate_archives_complete(file_sizes: DataFrame, spans: DataFrame) -> None:
    end_offsets = spans.groupBy("file").agg(F.max("stop").alias("end"))
    if (
        incomplete := file_sizes.join(end_offsets, "file", "left")
        .fillna(0)
        .where("end != size")
        .first()
    ):
        raise ValueError(
            f"{incomplete.file} has no valid WARC record at byte {incomplete.end}"
        )


def _read_spans(batches: Batches) -> Batches:
    for file_path, split, offset, stop in _open_splits(batches):
        rows, batch_bytes = [], 0
        while offset < stop:
            record = split.record_at(offset, with_block=True)
            rows.append({"file": file_path, "offset": offset, **_record_to_row(record)})
            offset = record.successor
            batch_bytes = batch_bytes + len(record.block)
            if batch_bytes >= SPLIT_BYTES or offset == stop:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, batch_bytes = [], 0


def _open_splits(batches: Batches) -> Iterator[tuple[str, ArchiveSplit, int, int]]:
    for row in iter_rows(batches):
        file_path, start, stop = row.values()
        with open_file(file_path) as file:
            yield file_path, ArchiveSplit(file, start, stop), start, stop


def _record_to_row(record: Record) -> dict[str, object]:
    fields, payload = record.fields, record.block
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": fields.get(PAGE_ID_FIELD.lower()),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_digest": base32(hashlib.sha1(payload).digest()),
    }
