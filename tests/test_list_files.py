"""Tests for splitting and decoding list files. The corrupt files are synthetic."""

import gzip
import random
import re

import pytest
from pyspark.sql import functions as F

from castgraph.sources import list_files
from castgraph.sources.list_files import (
    LATIN_1,
    SPLIT_BYTES_SETTING,
    scan_records,
    stream_records,
)

LIST_FILE_BYTES = b"A\tM (2012)\n\t\t\tN (2013)\n\nB\t\tM (2012)\n\n\nC\tM\n\n\n\nRen\xe9\tM\n\nRen\xe8\tM\n"
EXPECTED_RECORDS = [
    "A\tM (2012)\n\t\t\tN (2013)",
    "B\t\tM (2012)",
    "\nC\tM",
    "",
    "René\tM",
    "Renè\tM\n",
]


def read_record_texts(spark, path, **options):
    return sorted(
        row.record_text for row in scan_records(spark, str(path), **options).collect()
    )


@pytest.mark.parametrize(
    ("name", "pack"), [("a.list", bytes), ("a.list.gz", gzip.compress)]
)
def test_splits_records_on_blank_lines(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack(LIST_FILE_BYTES))
    assert read_record_texts(spark, tmp_path, encoding=LATIN_1) == sorted(
        EXPECTED_RECORDS
    )


def test_crlf_line_endings_require_explicit_delimiter(spark, tmp_path):
    (tmp_path / "a.list").write_bytes(LIST_FILE_BYTES.replace(b"\n", b"\r\n"))
    assert len(read_record_texts(spark, tmp_path)) == 1
    assert len(read_record_texts(spark, tmp_path, delimiter="\r\n\r\n")) == len(
        EXPECTED_RECORDS
    )


def test_invalid_bytes_become_replacement_characters(spark, tmp_path):
    rng = random.Random(0)
    edge_case_bytes = b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe9\xed\xf0\xf4\xf8\xff"
    records = [bytes(rng.choices(edge_case_bytes, k=6)) for _ in range(3000)]
    (tmp_path / "a.list").write_bytes(b"\n\n".join(records))
    assert read_record_texts(spark, tmp_path) == sorted(
        record.decode(errors="replace") for record in records
    )


def test_reads_encoding_from_partition_directory(spark, tmp_path):
    for encoding in ("UTF-8", LATIN_1):
        (tmp_path / f"text_encoding={encoding}").mkdir()
        (tmp_path / f"text_encoding={encoding}" / "a.list").write_bytes(
            "René".encode(encoding)
        )
    assert read_record_texts(spark, tmp_path) == ["René", "René"]


def test_truncated_gzip_fails_despite_ignore_corrupt_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    (tmp_path / "a.list.gz").write_bytes(gzip.compress(LIST_FILE_BYTES)[:-20])
    with pytest.raises(Exception, match="Truncated compressed stream"):
        read_record_texts(session, tmp_path)


VARIED_SEPARATOR_TEXT = "".join(f"{n}\tA\n\tB" + "\n" * n for n in (*range(2, 7), 3, 2))


def make_session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, str(split_bytes))
    return session


@pytest.mark.parametrize("split_bytes", [1, 7])
def test_scan_reads_each_record_once_across_split_boundaries(
    spark, tmp_path, split_bytes
):
    (tmp_path / "a.list").write_text("\n\n\n" + VARIED_SEPARATOR_TEXT + "End")
    actual = read_record_texts(
        make_session_with_split_size(spark, split_bytes), tmp_path
    )
    assert actual == sorted(("\n\n\n" + VARIED_SEPARATOR_TEXT + "End").split("\n\n"))


def test_stream_reads_each_record_once_across_split_boundaries(spark, tmp_path):
    (tmp_path / "a.list").write_text(VARIED_SEPARATOR_TEXT)
    actual = []
    stream_df = stream_records(
        make_session_with_split_size(spark, 1), str(tmp_path), files_per_batch=1
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: actual.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert sorted(row.record_text for row in actual) == sorted(
        VARIED_SEPARATOR_TEXT.split("\n\n")[:-1]
    )


@pytest.mark.parametrize(
    ("delimiter", "filler", "pattern"),
    [
        (b"\n\n", b"", b"\n\n"),
        (b"\n\n", b"\r", b"\n\r*\n"),
        (b"\n\r\n", b"", b"\n\r\n"),
    ],
)
def test_splitter_is_independent_of_range_and_buffer_boundaries(
    tmp_path, delimiter, filler, pattern
):
    rng, file = random.Random(1), tmp_path / "a.list"
    splitter = list_files.RecordSplitter(delimiter, filler, chunk_bytes=3)
    for _ in range(60):
        content = bytes(rng.choices(b"\n\n\n\ra", k=30))
        file.write_bytes(content)
        *expected, last = re.split(pattern, content)
        for offset in range(1, 31):
            parts = [
                *splitter.read(f"file:{file}", 0, offset),
                *splitter.read(f"file:{file}", offset, 30),
            ]
            assert sum(parts, []) == expected + [last] * bool(last)


@pytest.mark.parametrize(
    ("name", "pack"), [("a.list", bytes), ("a.list.gz", gzip.compress)]
)
def test_large_file_is_distributed_across_all_partitions(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack(VARIED_SEPARATOR_TEXT.encode() * 500))
    records_df = scan_records(make_session_with_split_size(spark, 5000), str(tmp_path))
    assert records_df.select(F.spark_partition_id()).distinct().count() == 4


def test_only_first_byte_order_mark_is_dropped(spark, tmp_path):
    (tmp_path / "a.list").write_text("\ufeff\ufeffA\n\n\ufeffB", encoding="utf-8")
    assert read_record_texts(make_session_with_split_size(spark, 2), tmp_path) == [
        "\ufeffA",
        "\ufeffB",
    ]


@pytest.mark.parametrize(
    ("name", "path"),
    [
        ("_x.list", ""),
        ("cohort=1/.x.list.gz", ""),
        ("_x.list", "_x.list"),
        ("_x.list", "*.list"),
    ],
)
def test_hidden_list_file_raises_error_with_file_name(spark, tmp_path, name, path):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    for file in (tmp_path / name, (tmp_path / name).with_name("a.list")):
        file.write_bytes(LIST_FILE_BYTES)
    with pytest.raises(ValueError, match=re.escape(name)):
        read_record_texts(spark, tmp_path / path)
