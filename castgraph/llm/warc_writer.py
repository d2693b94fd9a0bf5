"""Write web pages to WARC archives, deduplicating payloads with revisit records."""

import itertools
import string
import uuid
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.llm.texts import sanitise_text, slice_text_batches
from castgraph.llm.warc_records import PAGE_ID_FIELD, base32, format_record
from castgraph.operators.joins import ReusableJoinTable
from castgraph.sources.filesystem import create_file, mark_complete, create_folder
from castgraph.tasks import Batches, map_batches, iter_rows

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 6,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to the new folder ``path``.

    The payload is ``html`` encoded as UTF-8, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` (nulls last,
    ties broken by ``url``) is written as the response and the rest as revisits of it.

    A null ``url`` is written as ``about:blank``. Archives are uncompressed if ``gzip_level`` is
    None. Empty input creates a folder with no archives. ``_SUCCESS`` marks a completed write.
    """
    spark = pages.sparkSession
    folder = create_folder(spark, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def write_partition(batches: Batches) -> Batches:
        rows = iter_rows(slice_text_batches(batches))
        for partition_id, partition_rows in itertools.groupby(
            rows, lambda row: row["part"]
        ):
            file_path = f"{folder}/part-{partition_id:06d}{suffix}"
            with create_file(file_path) as stream:
                for row in partition_rows:
                    stream.write(_record(row, date, gzip_level))
            yield pa.record_batch({"file": [file_path]})

    records = _assign_record_types(pages, min_revisit_bytes).withColumn(
        "part", F.spark_partition_id()
    )
    materialise_and_free_shuffles(
        map_batches(records, write_partition, "file STRING")
    ).discard()
    mark_complete(spark, folder)


def _assign_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a ``revisit`` flag and the id of the ``original`` page to each page.

    Originals are identified from digests alone. Payloads are then shuffled by page id and digest,
    so heavily duplicated payloads are spread across all archives instead of causing skew.
    """
    payloads = pages.select(
        "page_id", "url", sanitise_text("html").cast("binary").alias("text")
    )
    join_key = F.struct("page_id", F.unhex(F.sha1("text")).alias("digest")).alias("key")
    meets_min_size = F.octet_length("text") >= min_revisit_bytes
    digests = materialise_and_free_shuffles(
        payloads.where(meets_min_size).select(join_key).select("key.*").distinct()
    ).rows
    originals = materialise_and_free_shuffles(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    duplicates = ReusableJoinTable(digests, "digest").join(
        originals.rows, originals.count
    )
    duplicates = duplicates.select(
        F.struct("page_id", "digest").alias("key"), "original"
    )

    copy_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("url")).alias("copy")
    )
    original_id = F.coalesce("original", "key.page_id")
    is_duplicate = (F.col("copy") > 1) | ~original_id.eqNullSafe(F.col("key.page_id"))
    return (
        payloads.select(join_key, "url", "text")
        .select("*", copy_number)
        .join(duplicates, "key", "left")
        .withColumns(
            {"original": original_id, "revisit": meets_min_size & is_duplicate}
        )
        .select("key.*", "url", "text", "copy", "original", "revisit")
    )


def _record(row: dict[str, Any], date: str, gzip_level: int | None) -> bytes:
    digest = base32(row["digest"])
    is_revisit = row["revisit"]

    def build_record_id(page_id: int | None, copy_number: int) -> str:
        """Build a deterministic id, so revisits can derive the original's id and retries match."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}/{copy_number}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(row["page_id"], row["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(row["original"], 1) if is_revisit else None,
        PAGE_ID_FIELD: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD.format(len(row["text"])).encode()
    return format_record(
        fields, http_headers if is_revisit else http_headers + row["text"], gzip_level
    )
