"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Each text is tokenised into words, with A-Z lowercased, followed by one end token. It is left-padded
with start tokens, which are never predicted. All out-of-vocabulary words share one entry in the
uniform distribution that unigrams back off to. :mod:`castgraph.llm.ngram_counts` trains the model.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.arrays import to_struct_array, sums
from castgraph.llm.hash_arrays import (
    MAX_MAPPED_BYTES,
    ShardedHashMap,
    distribute_if_small,
)
from castgraph.llm.lookups import decode_counts, look_up_by_shuffle
from castgraph.llm.ngram_tokens import KnownTokens, encode_batches
from castgraph.llm.texts import sanitise_text, text_udf
from castgraph.tasks import Batches, map_batches, iter_rows

_SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE"
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class NgramModel:
    """A trained model's table locations, discounts and corpus statistics.

    ``vocabulary`` maps a token's hash to its id and count. ``tables[k - 1]`` maps a k-gram to its
    adjusted count: the raw count at the highest order, or the number of distinct preceding tokens
    at lower orders. Lower orders also store four statistics for the k-gram as a context: the sum of
    its continuations' adjusted counts, and how many of those counts are 1, 2, and 3 or more.
    ``empty_context`` holds the same four statistics for the unigrams, and ``discounts[k - 1]``
    holds the discounts for counts of 1, 2, and 3 or more.
    """

    vocabulary: ShardedHashMap
    tables: list[ShardedHashMap]
    discounts: list[list[float]]
    empty_context: list[int]
    n_tokens: int
    n_types: int

    def score(
        self, docs: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Score the full ``text`` of each row.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
        of the text's probability), ``perplexity``, and ``unigram_score`` (a unigram baseline with
        add-one smoothing). A null or empty text is scored as a single end token. Null and duplicate
        ids are passed through. A model trained on no documents scores every text as 0.

        A model of up to ``max_mapped_bytes`` is memory-mapped on every worker to avoid a shuffle.
        For larger models, n-grams are shuffled to the tasks that memory-map their shards. Both
        strategies produce the same scores.
        """
        if distribute_if_small(
            docs.sparkSession, [self.vocabulary, *self.tables], max_mapped_bytes
        ):
            scores = text_udf(self._score_texts, _SCORES_SCHEMA, _SLICE_BYTES)(
                sanitise_text()
            )
            scored = docs.select("doc_id", scores.alias("scores"))
        else:
            scored = self._score_by_shuffle(docs)
        perplexity = F.pow(10, -F.col("scores.score") / F.col("scores.n_tokens"))
        return scored.select("doc_id", "scores.*", perplexity.alias("perplexity"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the metadata that :meth:`load` uses to restore the model."""
        metadata = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        )
        metadata.write.text(f"{path}/description")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a trained model from ``path``."""
        fields = json.loads(spark.read.text(f"{path}/description").first().value)
        hash_maps = [
            ShardedHashMap(**spec)
            for spec in [fields.pop("vocabulary"), *fields.pop("tables")]
        ]
        return cls(hash_maps[0], hash_maps[1:], **fields)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        tokens = KnownTokens.of_texts(texts, self.vocabulary, len(self.tables))
        lookups = [
            self.tables[0].look_up_repeated,
            *(table.look_up for table in self.tables[1:]),
        ]
        stats_by_order = (
            lookup(tokens.ngram_hashes(length))
            for length, lookup in enumerate(lookups, 1)
        )
        return self._scores(tokens, stats_by_order)

    def _score_by_shuffle(self, docs: DataFrame) -> DataFrame:
        encoded = encode_batches(docs, self.vocabulary)
        order = len(self.tables)

        def hash_ngrams(length: int, row: dict[str, Any]) -> np.ndarray:
            return KnownTokens.of_row(row, self.vocabulary, order).ngram_hashes(length)

        def score_batches(batches: Batches) -> Batches:
            for row in iter_rows(batches):
                stats_by_order = (
                    decode_counts(row[f"order_{k}"], ngram_table)
                    for k, ngram_table in enumerate(self.tables, 1)
                )
                scores = self._scores(
                    KnownTokens.of_row(row, self.vocabulary, order), stats_by_order
                )
                yield pa.record_batch(
                    {"doc_id": pa.array(row["ids"], "int64"), "scores": scores}
                )

        joined = encoded.rows
        for length, table in enumerate(self.tables, 1):
            ngram_stats = look_up_by_shuffle(
                encoded, table, partial(hash_ngrams, length)
            )
            joined = joined.join(ngram_stats.toDF("batch", f"order_{length}"), "batch")
        return map_batches(
            joined, score_batches, f"doc_id BIGINT, scores STRUCT<{_SCORES_SCHEMA}>"
        )

    def _scores(
        self, tokens: KnownTokens, stats_by_order: Iterable[np.ndarray]
    ) -> pa.Array:
        probability = np.full(len(tokens.places), 1 / (self.n_types + 1))
        context_stats = np.array(self.empty_context)[:, None]
        for stats, discounts in zip(stats_by_order, self.discounts, strict=True):
            count = stats[0, tokens.places]
            total = context_stats[0]
            discounted_count = count - np.array([0, *discounts])[np.minimum(count, 3)]
            backoff_mass = sum(
                discount * n_ngrams
                for discount, n_ngrams in zip(discounts, context_stats[1:])
            )
            np.divide(
                discounted_count + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            context_stats = stats[1:].take(tokens.places - 1, axis=1)
        unigram_probability = (tokens.seen + 1) / (self.n_tokens + self.n_types + 1)
        return to_struct_array(
            n_tokens=np.diff(tokens.offsets),
            n_known=sums(tokens.seen > 0, tokens.offsets),
            unigram_score=sums(np.log10(unigram_probability), tokens.offsets),
            score=sums(np.log10(probability), tokens.offsets),
        )
