"""A lexicon of toxic words and stems, learned from labelled texts in any language.

It holds weights learned from all examples, plus out-of-fold weights for each fold. Features of a
training text use the out-of-fold weights, so they resemble those of an unseen text.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sums,
)
from castgraph.llm.texts import slice_text_batches
from castgraph.tasks import Batches, map_batches

NUM_FOLDS = 5
# Sentinel fold for texts that were not in the training set.
UNSEEN_FOLD = NUM_FOLDS

STEM_LENGTHS = (4, 5, 6, 7)
MIN_WEIGHT = 0.4

# A term's weight is the toxic fraction of the texts containing it, reweighted to this class ratio
# and smoothed with a pseudocount of clean texts. A stem's counts are the sums of its words' counts.
_CLEAN_PER_TOXIC, _IMAGINED_CLEAN = 9, 3

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OBFUSCATED_PATTERN = "|".join(
    [r"\pL[0-9@$!*#._]+\pL", *(letter * 3 for letter in string.ascii_lowercase)]
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]")


class Tokens:
    """Whitespace-separated tokens of a batch of texts, encoded as ``codes`` into distinct ``forms``.

    For each form, ``words`` holds its normalised version (lowercased, stripped of surrounding
    punctuation and deobfuscated) and ``disguised`` flags whether it was obfuscated.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.binary_length(token_lists.flatten()).to_numpy() > 0
        encoded = token_lists.flatten().filter(is_non_empty).dictionary_encode()
        self.offsets = lengths_to_offsets(
            sums(
                is_non_empty, lengths_to_offsets(token_lists.value_lengths().to_numpy())
            )
        )
        self.codes = encoded.indices.to_numpy()
        self.forms = encoded.dictionary
        normalised = pc.ascii_trim(pc.utf8_lower(self.forms), string.punctuation)
        is_obfuscated = pc.match_substring_regex(normalised, _OBFUSCATED_PATTERN)
        deobfuscated = [
            _deobfuscate(word) for word in normalised.filter(is_obfuscated).to_pylist()
        ]
        self.disguised = is_obfuscated.to_numpy(zero_copy_only=False)
        self.words = pc.replace_with_mask(
            normalised, is_obfuscated, pa.array(deobfuscated, normalised.type)
        )


@dataclass(frozen=True)
class Lexicon:
    """``weights[fold, i]``, from 0 to 1, is the weight of ``terms[i]`` for texts in that fold."""

    terms: pa.Array
    weights: np.ndarray

    def weigh_words(self, words: pa.Array) -> np.ndarray:
        """Return each word's weight per fold, or 0 for out-of-vocabulary words."""
        term_indices = pc.index_in(words, self.terms).fill_null(-1).to_numpy()
        return np.pad(self.weights, [(0, 0), (0, 1)]).take(term_indices, axis=1)

    def weigh_stems(self, words: pa.Array) -> np.ndarray:
        """Return each word's maximum stem weight per fold."""
        return reduce(np.maximum, map(self.weigh_words, _extract_stems(words)))


def learn_lexicon(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> Lexicon:
    """Learn a lexicon of the highest-weighted terms from rows of ``(text, label, fold)``.

    ``n_toxic`` and ``n_clean`` are the numbers of toxic and clean rows in ``examples``.
    """
    count_columns = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]
    schema = ", ".join(["term STRING", *(f"{name} BIGINT" for name in count_columns)])

    def count_document_frequencies(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            tokens = Tokens(batch["text"])
            column_ids = (
                NUM_FOLDS * batch["label"].to_numpy() + batch["fold"].to_numpy()
            )
            encoded = tokens.words.dictionary_encode()
            words = encoded.dictionary
            vocab_size = len(encoded.dictionary)
            pair_keys = (
                offsets_to_parent_indices(tokens.offsets) * vocab_size
                + encoded.indices.to_numpy()[tokens.codes]
            )
            text_ids, word_ids = np.divmod(distinct(pair_keys)[0], vocab_size)
            counts = np.bincount(
                column_ids[text_ids] * vocab_size + word_ids,
                minlength=len(count_columns) * vocab_size,
            )
            for terms in (words, *_extract_stems(words)):
                term_counts = pa.table(
                    [terms, *counts.reshape(len(count_columns), vocab_size)],
                    ["term", *count_columns],
                )
                by_term = term_counts.drop_null().group_by("term", use_threads=False)
                yield from by_term.aggregate(
                    [(name, "sum") for name in count_columns]
                ).to_batches()

    def compute_weight(held_out_fold: int) -> Column:
        clean, toxic = (
            sum(
                F.col(f"{label}_{fold}")
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            )
            for label in ("clean", "toxic")
        )
        toxic_fraction = toxic / (
            toxic + clean * (_CLEAN_PER_TOXIC * n_toxic / n_clean) + _IMAGINED_CLEAN
        )
        return F.when(toxic_fraction >= MIN_WEIGHT, toxic_fraction).otherwise(0.0)

    top_terms = (
        map_batches(
            examples.select("text", "label", "fold"), count_document_frequencies, schema
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .select(
            "term", F.array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights")
        )
        .where(F.array_max("weights") > 0)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = top_terms["weights"].combine_chunks().flatten().to_numpy()
    return Lexicon(
        top_terms["term"].combine_chunks(), weights.reshape(-1, NUM_FOLDS + 1).T
    )


def _extract_stems(words: pa.Array) -> Iterator[pa.Array]:
    """For each stem length, yield the prefix plus "*" for longer words and null for the rest."""
    lengths = pc.utf8_length(words)
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, stem_length, 2**31, "*")
        yield pc.if_else(pc.greater(lengths, stem_length), stems, None)


def _deobfuscate(word: str) -> str:
    return _REPEATED_CHAR_PATTERN.sub(
        r"\1", _NON_LETTER_PATTERN.sub("", word.translate(_LEETSPEAK_TABLE))
    )
