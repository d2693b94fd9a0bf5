"""Tests for the Kneser-Ney model, checked against a reference, and its sharded hash map."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from castgraph.llm import queries
from castgraph.llm.hash_arrays import ShardedHashMap
from castgraph.llm.ngram_counts import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_ngram_model,
)
from castgraph.llm.ngram_model import NgramModel
from tests.llm.samples import get_corpus_dir, table, with_edge_case_rows, words_of

_START, _END = " start", " end"


class ReferenceKneserNeyModel:
    """In-memory reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.after = defaultdict(Counter)
        self.discounts = {}
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *estimate_discounts(*(counts_of_counts[n] for n in (1, 2, 3, 4))),
            ]
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                word_counts.total(),
                sum(self.discount(context, n) for n in word_counts.values()),
            )
            for context, word_counts in self.after.items()
        }

    def ngrams(self, text):
        tokens = [_START] * (self.order - 1) + words_of(text) + [_END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[context][ngram[-1]],
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def row(self, text):
        ngrams = self.ngrams(text)
        unigram_counts = [self.words[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.words.total() + len(self.words) + 1
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            sum(math.log10((count + 1) / smoothed_total) for count in unigram_counts),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def generate_zipf_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(num_words))


@pytest.mark.parametrize(
    ("order", "mapped"), [(1, 1 << 30), (3, 1 << 30), (4, 1 << 30), (3, 0)]
)
def test_scores_match_reference_model(spark, tmp_path, order, mapped):
    train_rows = with_edge_case_rows(
        [generate_zipf_text(seed, 200) for seed in range(30)]
        + [generate_zipf_text(99, 45_000)]
    )
    rows = train_rows + [
        (100 + seed, generate_zipf_text(100 + seed, 80) + " unheard")
        for seed in range(5)
    ]
    trained_model = train_ngram_model(
        table(spark, train_rows), str(tmp_path / "model"), order, mapped
    )
    model = NgramModel.load(spark, str(tmp_path / "model"))
    assert model == trained_model and model.tables[0].shards > 1
    assert FALLBACK_DISCOUNTS not in model.discounts

    reference = ReferenceKneserNeyModel([text for _, text in train_rows], order)
    expected = sorted((str(doc_id), *reference.row(text)) for doc_id, text in rows)
    scored_rows = model.score(table(spark, rows), mapped).collect()
    actual = sorted((str(row[0]), *row[1:5]) for row in scored_rows)
    assert actual == [pytest.approx(row) for row in expected]


def test_reference_probabilities_sum_to_one_for_any_context():
    reference = ReferenceKneserNeyModel(
        [generate_zipf_text(seed, 300) for seed in range(10)], 3
    )
    for context in [
        (_START, _START),
        ("w1", "w2"),
        ("unheard", "w1"),
        ("w1", "unheard"),
    ]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.words, "other"]
        )
        assert total == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert estimate_discounts(100, 0, 0, 0) == FALLBACK_DISCOUNTS
    assert estimate_discounts(100, 1, 90, 5) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("mapped", [1 << 30, 0])
def test_model_trained_on_empty_corpus_scores_zero(spark, tmp_path, mapped):
    model = train_ngram_model(table(spark, []), str(tmp_path / "model"), 2, mapped)
    scored_df = model.score(table(spark, [(1, "two words")]), mapped)
    assert scored_df.collect() == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert model.score(table(spark, []), mapped).collect() == []


def test_hash_map_returns_stored_values_and_zero_for_missing_keys(tmp_path):
    hashes = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    keys = np.sort(np.append(hashes[:10_000], np.array([0, 2**64 - 1], np.uint64)))
    hash_map = ShardedHashMap(f"file:{tmp_path}", shards=3, width=2)
    for shard_id in range(3):
        shard_keys = keys[keys % 3 == shard_id]
        hash_map.write_shard(
            shard_id, shard_keys, [shard_keys % 1000 + 1, shard_keys >> 20]
        )
    assert hash_map.look_up(keys).tolist() == [
        (keys % 1000 + 1).tolist(),
        (keys >> 20).tolist(),
    ]
    assert not hash_map.look_up(hashes[10_000:]).any()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    scored_rows = queries.language_model_scores(
        spark, get_corpus_dir("sf0.01")
    ).collect()
    assert scored_rows[0].train_tokens == sum(
        row.n_tokens for row in scored_rows if not row.held_out
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
