"""Tests for word hashing, size-bounded batches and the block shuffle."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from castgraph.llm.arrays import bounded_slices
from castgraph.llm.blocks import BLOCKS, map_buckets, partition_into_blocks
from castgraph.llm.texts import sanitise_text, text_udf
from castgraph.llm.words import build_translation_table, split_words
from castgraph.tasks import map_batches
from tests.llm.samples import words_of

_TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\u00a0",
    "eightchr",
    "x" * 31,
]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_words_and_hashes_map_one_to_one(texts):
    actual = split_words(pa.array(texts)[1:], build_translation_table())
    expected = [words_of(text) for text in texts[1:]]
    assert actual.counts.tolist() == [len(words) for words in expected]
    pairs = set(zip(sum(expected, []), actual.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(actual.hashes.tolist()))


def test_oversized_row_gets_its_own_slice():
    slices = bounded_slices(np.array([4, 6, 50, 0, 3, 8]), 10)
    assert [(span.start, span.stop) for span in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_text_udf_receives_complete_sanitised_texts_in_order(spark):
    # The third text is deliberately invalid UTF-8.
    raw_df = spark.createDataFrame(
        [(b"abc" * 9,), (None,), (b"a\xffb",), (b"z",)], "text BINARY"
    )
    texts_df = raw_df.coalesce(1).selectExpr("string(text) AS text")
    result = texts_df.select(
        text_udf(lambda batch: batch, "STRING", slice_bytes=5)(sanitise_text())
    ).collect()
    assert [row[0] for row in result] == ["abc" * 9, "", "a\ufffdb", "z"]


def test_block_shuffle_routes_all_rows_and_processes_empty_buckets(spark):
    def emit_blocks(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield partition_into_blocks(2 * ids, 6, [ids, ids**5])

    def sum_bucket(bucket, columns):
        assert (columns[0].astype(np.uint64) ** 5 == columns[1]).all()
        return pa.record_batch({"bucket": [bucket], "total": [int(columns[0].sum())]})

    blocks_df = map_batches(spark.range(1000, numPartitions=5), emit_blocks, BLOCKS)
    expected = Counter({bucket: 0 for bucket in range(6)})
    for row_id in range(1000):
        expected[2 * row_id % 6] += row_id
    assert dict(
        map_buckets(blocks_df, 6, 2, sum_bucket, "bucket LONG, total LONG").collect()
    ) == dict(expected)
