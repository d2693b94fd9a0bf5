"""Tests for WARC round trips and false record boundaries inside payloads."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest

from castgraph.llm.warc_reader import read_warc, resolve_revisits
from castgraph.llm.warc_records import format_record
from castgraph.llm.warc_writer import write_warc
from tests.llm.samples import row_counts, generate_text, table

_PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"


def make_resource_record(page_id, block, gzip_level=None):
    return format_record(
        {"warc-type": "resource", "Page-ID": page_id}, block, gzip_level
    )


@pytest.mark.parametrize("gzip_level", [None, 6], ids=["plain", "gzip"])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, gzip_level
):
    # The third payload and the second URL are crafted to look like parts of a WARC file.
    embedded_warc = (make_resource_record(666, b"forged") * 3).decode()
    rows = [
        (5, "http://a.example/é", "<p>Émile</p>", "revisit", 2),
        (
            2,
            "http://a.example/\r\nContent-Length: 0\r\n\r\n",
            "<p>Émile</p>",
            "response",
            None,
        ),
        (3, None, f"\r\n\r\n{embedded_warc}", "response", None),
        (None, "http://b.example/", "<p>Émile</p>", "revisit", 2),
        (None, "http://b.example/", "unnamed", "response", None),
        (7, "http://c.example/", None, "response", None),
        (8, "http://c.example/", "", "revisit", 7),
        (9, "http://d.example/", "twice", "response", None),
        (9, "http://d.example/", "twice", "revisit", 9),
        (9, "http://d.example/", generate_text(1, 30_000), "response", None),
    ]
    path = str(tmp_path / "an archive")
    write_warc(
        table(spark, [row[:3] for row in rows], _PAGES_SCHEMA),
        path,
        gzip_level=gzip_level,
    )
    records_df = read_warc(spark, path, split_bytes=20_000)

    expected = Counter()
    for page_id, _, html, record_type, original_id in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, record_type, payload, digest, original_id] += 1
    assert (
        row_counts(resolve_revisits(records_df, "payload", "payload_digest"))
        == expected
    )
    assert len(row_counts(records_df, "record_id")) == len(rows)
    data = b"".join(
        file.read_bytes() for file in (tmp_path / "an archive").glob("part-*")
    )
    assert (gzip.decompress(data) if gzip_level else data).count("Émile".encode()) == 1


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(page_id, None, "abc" if page_id < 2 else "abcd") for page_id in range(4)]
    write_warc(
        table(spark, rows, _PAGES_SCHEMA), str(tmp_path / "out"), min_revisit_bytes=4
    )
    revisits_df = read_warc(spark, str(tmp_path / "out")).where(
        "record_type = 'revisit'"
    )
    assert row_counts(revisits_df, "page_id") == {(3,): 1}


@pytest.mark.parametrize(("suffix", "gzip_level"), [("warc", None), ("warc.gz", 0)])
def test_nested_archives_are_not_parsed_as_records(spark, tmp_path, suffix, gzip_level):
    nested_warc = make_resource_record(666, b"nested", gzip_level) * 5
    # Without its trailer, the last nested record ends exactly where the outer record does.
    blocks = [
        [nested_warc, nested_warc[:-4], b"WARC/1.1\r\n", b""][i % 4] for i in range(24)
    ]
    records = [
        make_resource_record(page_id, block, gzip_level)
        for page_id, block in enumerate(blocks)
    ]
    (tmp_path / f"nested.{suffix}").write_bytes(b"".join(records))
    (tmp_path / f"empty.{suffix}").write_bytes(b"")
    records_df = read_warc(spark, str(tmp_path), split_bytes=301)
    assert row_counts(records_df, "page_id", "payload") == Counter(enumerate(blocks))


def test_payload_of_repeated_magic_bytes_is_read_as_one_record(spark, tmp_path):
    (tmp_path / "magic.warc").write_bytes(
        make_resource_record(1, b"WARC/1.0\r\n" * 100_000)
    )
    assert row_counts(read_warc(spark, str(tmp_path)), "page_id", "offset") == {
        (1, 0): 1
    }


def test_truncated_record_raises_in_strict_mode_and_is_dropped_otherwise(
    spark, tmp_path
):
    # The second record is deliberately truncated.
    valid_record = make_resource_record(1, b"whole", 6)
    (tmp_path / "cut.warc.gz").write_bytes(
        valid_record + make_resource_record(2, b"cut short", 6)[:-9]
    )
    with pytest.raises(ValueError, match=f"cut.warc.gz .* byte {len(valid_record)}"):
        read_warc(spark, str(tmp_path))
    assert row_counts(read_warc(spark, str(tmp_path), strict=False), "page_id") == {
        (1,): 1
    }


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(table(spark, [], _PAGES_SCHEMA), str(tmp_path / "out"))
    assert resolve_revisits(read_warc(spark, str(tmp_path / "out"))).collect() == []
