"""Tests that the block shuffle routes every entry to its bucket with a bounded fan-out."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from castgraph.llm import blocks, ngram_counts, shingle_sets
from castgraph.llm.blocks import BLOCKS, FAN_OUT, map_buckets, partition_into_blocks
from castgraph.llm.jaccard import JaccardJoin
from castgraph.tasks import map_batches
from tests.llm.samples import row_counts, generate_text, table, with_edge_case_rows


@pytest.mark.parametrize("buckets", [1, FAN_OUT, FAN_OUT + 1, FAN_OUT**2 + 1])
def test_routes_entries_to_buckets_with_bounded_fan_out(monkeypatch, buckets):
    monkeypatch.setattr(blocks, "BUCKET_ENTRIES", 50)
    keys = np.random.default_rng(buckets).integers(0, 2**64, 6000, np.uint64)
    assert len(partition_into_blocks(keys, buckets, [keys])) <= FAN_OUT
    batches = [
        partition_into_blocks(part, buckets, [part, part % 7])
        for part in np.split(keys, [0, 3000, 5000])
    ]
    for span, next_span in itertools.pairwise(blocks._plan_shuffle_spans(buckets)):
        sorted_batch = pa.concat_batches(batches).sort_by("bucket")
        batches = list(blocks._subdivide_blocks(span, next_span, iter([sorted_batch])))
    actual = [
        (row["bucket"], *entry)
        for row in pa.concat_batches(batches).to_pylist()
        for columns in blocks._merge_blocks(iter([row["block"]]))
        for entry in zip(*(column.tolist() for column in columns))
    ]
    assert sorted(actual) == sorted(
        (key % buckets, key, key % 7) for key in keys.tolist()
    )


def test_delivers_entries_exactly_once_when_spans_are_split_across_tasks(spark):
    num_buckets, num_entries = FAN_OUT + 1, 10_000
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50")

    def partition_batches(batches):
        for batch in batches:
            yield partition_into_blocks(
                batch["id"].to_numpy(), num_buckets, [batch["id"].to_numpy()]
            )

    def collect_bucket_ids(bucket, columns):
        ids = pa.array([sorted(columns[0].tolist())], pa.list_(pa.int64()))
        return pa.record_batch({"number": [bucket], "ids": ids})

    blocks_df = map_batches(
        session.range(num_entries, numPartitions=3), partition_batches, BLOCKS
    )
    actual = map_buckets(
        blocks_df, num_buckets, 1, collect_bucket_ids, "number LONG, ids ARRAY<LONG>"
    ).collect()
    assert sorted(actual) == [
        (n, list(range(n, num_entries, num_buckets))) for n in range(num_buckets)
    ]


def test_jaccard_components_are_independent_of_bucket_count(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "bucket_count", lambda *_: FAN_OUT + 1)
    texts = [
        generate_text(1, 100),
        generate_text(1, 99),
        generate_text(1, 60) + " " + generate_text(2, 60),
        None,
    ]
    components_df = JaccardJoin(table(spark, enumerate(texts))).components()
    assert sorted(components_df.collect()) == [
        (0, 96, 0, 1),
        (1, 95, 0, 1),
        (2, 116, 2, 0),
        (3, 0, 3, 0),
    ]


def test_model_scores_are_independent_of_bucket_count(spark, monkeypatch, tmp_path):
    docs_df = table(
        spark,
        with_edge_case_rows([generate_text(seed % 7, 20 + seed) for seed in range(20)]),
    )
    expected = row_counts(
        ngram_counts.train_ngram_model(docs_df, f"{tmp_path}/few", order=2).score(
            docs_df
        )
    )
    monkeypatch.setattr(ngram_counts, "bucket_count", lambda *_: FAN_OUT + 1)
    model = ngram_counts.train_ngram_model(docs_df, f"{tmp_path}/many", order=2)
    assert row_counts(model.score(docs_df)) == expected
