"""Jobs that prepare raw data for downstream jobs. Each overwrites its previous output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.operators.curation import curated_casts, validate_credits
from castgraph.operators.joins import ReusableJoinTable
from castgraph.sources.list_files import (
    BYTE_ORDER_MARK,
    LATIN_1,
    RECORD_DELIMITER,
    UTF_8,
    decode_bytes,
    scan_raw_records,
)
from castgraph.sources.store import replacing, write_table
from castgraph.workspace import stage, transient_stages

# A valid record has "(" followed by a four-digit year or "????" somewhere after its first tab.
_RECORD_PATTERN = r"(?s)\A[^\t]*+\t.*?\((?:[0-9]{4}|\?{4})"


def curate_catalogue(
    appearances: DataFrame, people: DataFrame, output_path: str
) -> DataFrame:
    """Atomically write the ``titles``, ``casts`` and ``quarantine`` tables; return the casts."""
    spark = appearances.sparkSession
    with transient_stages(spark), replacing(spark, output_path) as folder:
        credits = stage(validate_credits(appearances, people)).rows
        write_table(
            credits.where("reason IS NOT NULL").drop("cohort"), f"{folder}/quarantine"
        )
        casts = write_table(
            curated_casts(credits.where("reason IS NULL")), f"{folder}/casts"
        )
        agg_exprs = F.count("*").alias("cast_size"), F.sum("credits").alias("credits")
        write_table(casts.groupBy("title", "year").agg(*agg_exprs), f"{folder}/titles")
        return casts


def prepare_downloaded_lists(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    file_id: Column | str = "file_name",
) -> DataFrame:
    """Convert the files in ``input_path/cohort=N`` into clean, deduplicated UTF-8 lists.

    Writes ``lists/cohort=N``, a ``quarantine`` table of headers, footers and other non-record text,
    and a ``records`` table. Returns ``records``: one row per ``cohort`` and ``record_text``, with
    its number of ``copies`` and minimum ``file_id``. Unless a ``text_encoding=...`` partition sets
    the encoding, a file is decoded as UTF-8 if it is entirely valid UTF-8, or else as ISO-8859-1.
    """
    with transient_stages(spark), replacing(spark, output_path) as folder:
        chunks = _decode_chunks(scan_raw_records(spark, input_path, filler="\r"))
        is_record = F.col("record_text").rlike(_RECORD_PATTERN)
        invalid_chunks = chunks.where(~is_record & (F.col("record_text") != ""))
        write_table(
            invalid_chunks.select("cohort", "path", "record_text"),
            f"{folder}/quarantine",
        )
        deduplicated = (
            chunks.where(is_record)
            .groupBy("cohort", "record_text")
            .agg(F.count("*").alias("copies"), F.min(file_id).alias("first_file_id"))
        )
        records = write_table(deduplicated, f"{folder}/records")
        _write_lists(records.select("cohort", "record_text"), f"{folder}/lists")
        return records


def _decode_chunks(raw_chunks: DataFrame) -> DataFrame:
    if "text_encoding" not in raw_chunks.columns:
        raw_chunks = raw_chunks.withColumn("text_encoding", F.lit(None))
    declares_latin1 = F.col("text_encoding").cast("string") == LATIN_1
    chunks = stage(
        raw_chunks.withColumn("declared_latin", declares_latin1).drop("text_encoding")
    ).rows
    has_invalid_utf8 = ~F.bool_and(F.is_valid_utf8(F.col("record").cast("string")))
    is_latin1 = F.coalesce(F.max("declared_latin"), has_invalid_utf8).alias("latin")
    encodings = stage(chunks.groupBy("path").agg(is_latin1))
    record = F.col("record")
    text = F.when(F.col("latin"), decode_bytes(record, LATIN_1)).otherwise(
        decode_bytes(record, UTF_8)
    )
    clean_text = F.btrim(F.replace(text, F.lit("\r")), F.lit("\n"))
    return (
        ReusableJoinTable(chunks, "path")
        .join(encodings.rows, encodings.count)
        .withColumn("record_text", clean_text)
    )


def _write_lists(records: DataFrame, folder: str) -> None:
    has_bom = F.col("record_text").startswith(BYTE_ORDER_MARK)
    records.where(~has_bom).write.partitionBy("cohort").text(
        folder, lineSep=RECORD_DELIMITER
    )
    # Readers strip a file's leading BOM, so give each such record its own file and an extra BOM.
    escaped_text = F.concat(F.lit(BYTE_ORDER_MARK), "record_text")
    bom_writer = (
        records.where(has_bom)
        .select("cohort", escaped_text)
        .write.option("maxRecordsPerFile", 1)
    )
    bom_writer.mode("append").partitionBy("cohort").text(
        folder, lineSep=RECORD_DELIMITER
    )
