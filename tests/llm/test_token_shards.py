"""Round-trip tests for patched frame-of-reference (PFOR) encoding and token shards."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castgraph.llm import pfor
from castgraph.llm.arrays import lengths_to_offsets
from castgraph.llm.token_shards import TokenShard, read_token_shards, write_token_shards
from castgraph.llm.tokenization import DocumentEncoder, get_tokenizer_path
from tests.llm.samples import (
    load_reference_tokenizer,
    generate_text,
    table,
    with_edge_case_rows,
)

_TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, get_tokenizer_path(_TOKENIZER), end_id=2)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(1000, 1020), max_size=60),
    st.integers(1, 9),
    st.sampled_from([1, 50, 90, 100]),
)
def test_pfor_round_trip(numbers, repeats, percentile):
    values = np.array(numbers * repeats, np.uint32)
    data, sizes = pfor.encode(values, percentile)
    assert (
        pfor.decode(data, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 70_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 99]] += 1 << 18
    assert pfor.encode(values)[1].tolist() == [7 + 3 * 16 + 2 * (1 + 2)]
    assert pfor.encode(values, percentile=100)[1].tolist() == [7 + 19 * 16]
    assert pfor.encode(np.full(128, 9, np.uint32))[1].tolist() == [7]


def test_shards_round_trip_in_doc_id_order(spark, encoder, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = with_edge_case_rows(
        [generate_text(seed, 40 * seed) for seed in range(1, 20)]
        + [generate_text(0, 60_000)]
    )
    write_token_shards(
        table(session, reversed(rows)), str(tmp_path / "a corpus"), encoder
    )
    result = (
        read_token_shards(spark, str(tmp_path / "a corpus")).orderBy("start").collect()
    )

    tokenizer = load_reference_tokenizer(_TOKENIZER)
    expected = [
        (doc_id, tokenizer.encode(text or "").ids + [2]) for doc_id, text in rows
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in result] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [row.n_tokens for row in result] == [len(ids) for _, ids in actual]
    assert [row.start for row in result] == lengths_to_offsets(
        [row.n_tokens for row in result]
    )[:-1].tolist()

    shard_files = sorted((tmp_path / "a corpus").glob("*.pfor"))
    assert len(shard_files) > 1
    tokens = [token for _, ids in actual for token in ids]
    assert (
        TokenShard(pa.OSFile(str(shard_files[0]))).read(130, 300).tolist()
        == tokens[130:300]
    )
    with pytest.raises(ValueError, match="complete"):
        TokenShard(pa.BufferReader(shard_files[0].read_bytes()[:-5]))


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(
    spark, encoder, tmp_path
):
    path = str(tmp_path / "empty")
    write_token_shards(table(spark, []), path, encoder)
    assert read_token_shards(spark, path).count() == 0
    with pytest.raises(FileExistsError):
        write_token_shards(table(spark, []), path, encoder)
