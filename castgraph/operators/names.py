"""Name and title matching: exact, normalised, or fuzzy within an edit distance of one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castgraph.functions.text import normalise_text, collapse_whitespace, remove_char_at
from castgraph.operators.frames import union_by_name
from castgraph.operators.joins import (
    BUCKETS_PER_TASK,
    ReusableJoinTable,
    shuffle_partitions,
)
from castgraph.workspace import stage

# Bit flags recording which input tables contain a string.
_LEFT, _RIGHT = 1, 2


def build_name_index(people: DataFrame) -> DataFrame:
    """Return the smallest ``person_id`` and the number of ``matches`` per exact ``person_name``.

    Lookups are skewed towards a few names. The index is staged because Spark splits skewed keys
    when joining to a materialised table, but not when joining directly to an aggregation.
    """
    per_name = people.groupBy("person_name").agg(
        F.min("person_id").alias("person_id"), F.count("*").alias("matches")
    )
    return stage(per_name).rows


def title_spelling_variants(appearances: DataFrame) -> DataFrame:
    """Map titles that differ only in case, spacing or Unicode form to their most used spelling."""
    spellings = stage(
        appearances.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count_distinct("credit_id").alias("credits"))
        .withColumn("plain", collapse_whitespace(normalise_text(F.col("title"))))
    ).rows
    most_used = F.min_by("title", F.struct(-F.col("credits"), "title")).alias(
        "preferred_title"
    )
    groups = spellings.groupBy("plain").agg(most_used, F.count("*").alias("spellings"))
    variant_groups = stage(groups.where("spellings > 1")).rows
    return spellings.join(variant_groups, "plain").select(
        "title", "preferred_title", "credits"
    )


def within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Fuzzy join two single-column DataFrames on a Levenshtein distance (``edits``) of at most one.

    Matching strings become equal after deleting at most one character from each, so grouping by
    deletion variant finds every pair without a cross join. A single edit also leaves one half of
    the string unchanged, so strings are partitioned by their halves and variants are generated
    after the shuffle. The variants themselves are only shuffled for skewed buckets.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    num_partitions = shuffle_partitions(left.sparkSession)
    tagged = union_by_name(
        left.toDF("text").withColumn("sides", F.lit(_LEFT)),
        right.toDF("text").withColumn("sides", F.lit(_RIGHT)),
    )
    texts = stage(
        tagged.dropna().groupBy("text").agg(F.bit_or("sides").alias("sides"))
    ).rows
    exact = texts.where(F.col("sides") == _LEFT | _RIGHT).selectExpr(
        "text one", "text other"
    )
    halves = _bucket_by_halves(texts, num_partitions * BUCKETS_PER_TASK)
    hot_buckets = F.broadcast(ReusableJoinTable(halves, "bucket").hot_keys.rows)
    unskewed = halves.join(hot_buckets, "bucket", "anti").repartition(
        num_partitions, "bucket"
    )
    skewed = halves.join(hot_buckets, "bucket", "semi").repartition(num_partitions)
    return (
        union_by_name(
            exact, _match_deletion_variants(unskewed), _match_deletion_variants(skewed)
        )
        .toDF(left_col, right_col)
        .withColumn("edits", F.levenshtein(left_col, right_col, threshold=1))
        .where("edits >= 0")
        .distinct()
    )


def suggest_names(queries: DataFrame, people: DataFrame) -> DataFrame:
    """Suggest the closest person within one edit for each ``asked_name`` with no exact match."""
    name_index = build_name_index(people)
    unmatched = stage(
        queries.dropna()
        .distinct()
        .join(name_index, F.col("asked_name") == F.col("person_name"), "anti")
        .withColumn("typed", normalise_text(F.col("asked_name")))
    ).rows
    known_names = stage(
        name_index.withColumn("known", normalise_text(F.col("person_name")))
        .groupBy("known")
        .agg(F.min("person_id").alias("person_id"))
    ).rows
    best_matches = (
        within_one_edit(unmatched.select("typed"), known_names.select("known"))
        .join(known_names, "known")
        .groupBy("typed")
        .agg(F.min(F.struct("edits", "person_id")).alias("closest"))
    )
    suggestions = unmatched.join(best_matches, "typed", "left")
    return suggestions.select("asked_name", "closest.person_id", "closest.edits")


def _bucket_by_halves(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Explode each string into four rows and assign each a ``bucket`` by hashing one half.

    There is one row per deletion count (``cut``, 0 or 1) and half (``front`` marks the prefix).
    """
    df = texts.withColumn("cut", F.explode(F.lit([0, 1])))
    df = df.withColumn("front", F.explode(F.lit([True, False])))
    length = F.length("text") - F.col("cut")
    prefix = F.left("text", _text_midpoint())
    suffix = F.right("text", length - _text_midpoint())
    half = F.when(F.col("front"), prefix).otherwise(suffix)
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64("front", length, half), F.lit(num_buckets))
    )


def _text_midpoint() -> Column:
    return F.expr("int((length(text) - cut) div 2)")


def _match_deletion_variants(halves: DataFrame) -> DataFrame:
    """Pair unequal left and right strings that match after deletions outside their shared half."""
    start = F.when(F.col("front"), _text_midpoint() + 1).otherwise(1) * F.col("cut")
    end = F.when(F.col("front"), F.length("text")).otherwise(_text_midpoint()) * F.col(
        "cut"
    )
    positions = halves.withColumn(
        "place", F.explode(F.when(start <= end, F.sequence(start, end)))
    )
    variants = positions.withColumn(
        "form", F.xxhash64(remove_char_at(F.col("text"), F.col("place")))
    )
    texts_by_side = (
        F.collect_set(
            F.when(F.col("sides").bitwiseAND(side) != 0, F.col("text"))
        ).alias(name)
        for side, name in ((_LEFT, "lefts"), (_RIGHT, "rights"))
    )
    return (
        variants.withColumn(
            "sharers", F.count("*").over(Window.partitionBy("form", "bucket"))
        )
        .where("sharers > 1")
        .groupBy("form", "bucket")
        .agg(*texts_by_side)
        .withColumn("one", F.explode("lefts"))
        .select("one", F.explode("rights").alias("other"))
        .where("one != other")
    )
