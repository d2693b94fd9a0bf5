"""Quality rules: remove per-host boilerplate lines, and reject documents with too little left.

Lines are normalised and hashed, and Spark counts the distinct documents per host that contain each
line. Evaluating the rules shuffles only hashes. Normalisation lower-cases A-Z, maps all digits to 0
and collapses whitespace, so a footer matches regardless of its date or counter.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.llm.arrays import (
    to_list_array,
    to_struct_array,
    from_binary_array,
    lengths_to_offsets,
    sums,
)
from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.llm.texts import sanitise_text, text_udf
from castgraph.llm.words import Words, build_translation_table, hash_spans, split_words
from castgraph.operators.joins import ReusableJoinTable, broadcast_if_small
from castgraph.workspace import Stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_CASE_SENSITIVE_ALPHABET = build_translation_table(lower_case=False)
_NORMALISED_ALPHABET = build_translation_table().translate(
    bytes.maketrans(b"123456789", b"000000000")
)
_INLINE_WHITESPACE = b" \t\v\f\r"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_LINE_TYPE = "STRUCT<hash: BIGINT, n_words: BIGINT>"
_PROFILE_SCHEMA = ", ".join(
    [*(f"{name} BIGINT" for name in _METRIC_COLUMNS), f"lines ARRAY<{_LINE_TYPE}>"]
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Words are runs of characters other than ASCII whitespace.

    A document fails the base checks with fewer than ``min_words``, or with more than
    ``max_repeat_percent`` of its words inside repeated three-word windows. A line is frequent when
    it occurs in more than ``max_line_documents`` of a host's documents, regardless of host size. A
    document with frequent lines is rejected when fewer than ``min_words_left``, or less than
    ``min_share_left`` of its words, lie outside them.

    Frequent lines are removed. However, in a large host a line such as "Yes." recurs by chance, so
    lines found in at most ``max_line_share`` of the host's documents are retained where they total
    at most ``max_chance_words`` in a document. This does not affect whether the document is kept.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.001
    min_words_left: int = 20
    min_share_left: float = 0.3
    max_chance_words: int = 3


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Compute metrics and a pass/fail result for each row of ``doc_id``, ``text`` and ``host_col``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept``, ``removed_lines`` (zero-based) and
    ``n_removed_words``.

    Exact duplicates within a host count as one document, so a heavily duplicated text is not taken
    for boilerplate. Rows with a null host are treated as one host. A null or empty text has no
    words and fails. Null and duplicate ``doc_id`` values are passed through.
    """
    return _evaluate_rules(docs, rules, host_col).drop("key")


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with boilerplate removed from ``text``."""
    affected = _evaluate_rules(docs, rules, host_col).where(
        ~F.col("kept") | (F.col("n_removed_words") > 0)
    )
    changes = materialise_and_free_shuffles(
        affected.select("key", "kept", "removed_lines").distinct(),
        size=F.sum(F.size("removed_lines") + 1),
    )
    rows = docs.select(F.struct("*").alias("row"), _row_key(host_col))
    rows = rows.join(
        broadcast_if_small(changes.rows, changes.metrics["size"] or 0), "key", "left"
    )
    lines = F.split("row.text", "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return (
        rows.where(F.coalesce("kept", F.lit(True)))
        .withColumn("lines", F.when(F.col("kept"), lines))
        .select(
            F.col("row")
            .withField("text", F.coalesce(cleaned_text, "row.text"))
            .alias("row")
        )
        .select("row.*")
    )


def _row_key(host_col: str) -> Column:
    """Build a join key that distinguishes rows whose results could differ, even with equal ids."""
    return F.struct(
        "doc_id", F.xxhash64(host_col, sanitise_text()).alias("content")
    ).alias("key")


def _evaluate_rules(docs: DataFrame, rules: QualityRules, host_col: str) -> DataFrame:
    profile = text_udf(_profile_texts, _PROFILE_SCHEMA)(sanitise_text()).alias(
        "profile"
    )
    profiled = docs.select(
        _row_key(host_col), F.xxhash64(host_col).alias("host"), profile
    )
    profiles = materialise_and_free_shuffles(
        profiled.select("key", "host", "profile.*")
    ).rows

    n_words = F.col("n_words")
    n_frequent_words = F.coalesce("n_frequent_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    min_remaining = F.greatest(
        F.lit(rules.min_words_left), rules.min_share_left * n_words
    )
    boilerplate_failed = (n_frequent_words > 0) & (
        n_words - n_frequent_words < min_remaining
    )
    return profiles.join(_compute_line_removals(profiles, rules), "key", "left").select(
        "key",
        "key.doc_id",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~boilerplate_failed).alias("kept"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        F.coalesce("n_removed_words", F.lit(0)).alias("n_removed_words"),
    )


def _compute_line_removals(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``n_frequent_words``, ``removed_lines`` and ``n_removed_words`` per affected key."""
    lines = (
        profiles.select("key", "host", F.posexplode("lines").alias("number", "line"))
        .where("line.n_words > 0")
        .withColumn("id", F.xxhash64("host", "line.hash"))
        .select("key", "host", "number", "line.n_words", "id")
    )
    frequent_lines = _find_frequent_lines(profiles, lines, rules)
    occurrences = ReusableJoinTable(lines.drop("host"), "id").join(
        frequent_lines.rows, frequent_lines.count
    )
    distinct_lines = F.sort_array(
        F.collect_set(F.struct("number", "n_words", "is_rare"))
    )
    matched_lines = F.col("lines")
    keep_rare = (
        _sum_word_counts(F.filter(matched_lines, lambda line: line.is_rare))
        <= rules.max_chance_words
    )
    removed = F.when(
        keep_rare, F.filter(matched_lines, lambda line: ~line.is_rare)
    ).otherwise(matched_lines)
    return (
        occurrences.groupBy("key")
        .agg(distinct_lines.alias("lines"))
        .withColumn("removed", removed)
        .select(
            "key",
            _sum_word_counts(matched_lines).alias("n_frequent_words"),
            F.col("removed.number").alias("removed_lines"),
            _sum_word_counts(F.col("removed")).alias("n_removed_words"),
        )
    )


def _sum_word_counts(lines: Column) -> Column:
    return F.aggregate(
        lines, F.lit(0).cast("long"), lambda total, line: total + line.n_words
    )


def _find_frequent_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> Stage:
    """Return each frequent line's ``id``, and whether it ``is_rare`` relative to its host size."""
    doc_count = F.count_distinct("key.content")
    host_sizes = materialise_and_free_shuffles(
        profiles.groupBy("host").agg(doc_count.alias("host_size"))
    )
    line_counts = lines.groupBy("host", "id").agg(doc_count.alias("holders"))
    frequent_counts = materialise_and_free_shuffles(
        line_counts.where(F.col("holders") > rules.max_line_documents)
    )
    is_rare = F.col("holders") <= rules.max_line_share * F.col("host_size")
    frequent_lines = materialise_and_free_shuffles(
        ReusableJoinTable(frequent_counts.rows, "host")
        .join(host_sizes.rows, host_sizes.count)
        .select("id", is_rare.alias("is_rare"))
    )
    for intermediate in (host_sizes, frequent_counts):
        intermediate.discard()
    return frequent_lines


def _profile_texts(texts: pa.Array) -> pa.Array:
    """Compute each text's metrics, and the normalised hash and word count of each of its lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
    line_words = split_words(lines, _CASE_SENSITIVE_ALPHABET)
    words = Words(line_words.hashes, line_words.offsets[line_offsets])
    normalised = split_words(lines, _NORMALISED_ALPHABET)
    line_hashes = hash_spans(
        normalised.hashes.view(np.uint8),
        8 * normalised.offsets[:-1],
        8 * normalised.counts,
    )
    data, byte_offsets = from_binary_array(lines)
    is_duplicate = Words(
        hash_spans(data, byte_offsets[:-1], np.diff(byte_offsets)), line_offsets
    ).is_copy()

    def count_chars(characters: bytes) -> np.ndarray:
        mask = data.tobytes().translate(
            bytes(byte in characters for byte in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.diff(np.searchsorted(positions, byte_offsets[line_offsets]))

    line_profiles = to_struct_array(
        hash=line_hashes.view(np.int64), n_words=line_words.counts
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=sums(pc.utf8_length(lines).to_numpy(), line_offsets)
        - count_chars(_INLINE_WHITESPACE),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=sums(is_duplicate & (line_words.counts > 0), line_offsets),
        n_repeat_words=sums(_repeated_window_mask(words), words.offsets),
        lines=to_list_array(line_profiles, line_offsets),
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    order, group_offsets = words.windows(REPEAT_WINDOW).equal_groups()
    sizes = np.diff(group_offsets)
    starts = words.window_starts(REPEAT_WINDOW)[0][order[np.repeat(sizes > 1, sizes)]]
    mask = np.zeros(len(words.hashes), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
