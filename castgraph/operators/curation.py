"""Validate raw credits and consolidate them into one row per work and one per work and person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.functions.text import normalise_text, collapse_whitespace
from castgraph.operators.frames import union_by_name
from castgraph.operators.graph import is_valid_appearance
from castgraph.operators.joins import ReusableJoinTable
from castgraph.workspace import stage


def validate_credits(appearances: DataFrame, people: DataFrame) -> DataFrame:
    """Deduplicate credits, adding the person's ``cohort`` and a rejection ``reason`` if invalid."""
    credits = stage(appearances.distinct()).rows
    valid_credits = credits.where(is_valid_appearance())
    known_people = people.select("person_id", "cohort", F.lit(True).alias("known"))
    credited_people = stage(
        valid_credits.select("person_id")
        .distinct()
        .join(known_people, "person_id", "left")
    )
    enriched = ReusableJoinTable(valid_credits, "person_id").join(
        credited_people.rows, credited_people.count
    )
    missing_field_reason = F.when(F.col("title").isNull(), "no_title").otherwise(
        "no_person"
    )
    return union_by_name(
        credits.where(~is_valid_appearance()).withColumn(
            "reason", missing_field_reason
        ),
        enriched.withColumn(
            "reason", F.when(F.col("known").isNull(), "unknown_person")
        ).drop("known"),
    )


def curated_casts(credits: DataFrame) -> DataFrame:
    """Aggregate credits to one row per work and person.

    Each row has ``title``, ``year``, ``person_id``, ``cohort``, ``credits``, ``episodes`` and
    ``billing``. Titles that differ only in case, whitespace or Unicode form are one work. Its title
    and year are the most frequent values among its credits, with ties going to the smallest value.
    """
    title_counts = credits.groupBy("title", "release_year").count()
    title_counts = stage(
        title_counts.withColumn(
            "work", collapse_whitespace(normalise_text(F.col("title")))
        )
    ).rows
    title_lookup = stage(
        title_counts.select("work", "title")
        .distinct()
        .join(
            _most_frequent_value(title_counts, F.col("title")).toDF(
                "work", "preferred"
            ),
            "work",
        )
        .join(
            _most_frequent_value(title_counts, F.col("release_year")).toDF(
                "work", "year"
            ),
            "work",
            "left",
        )
        .drop("work")
    )
    return (
        ReusableJoinTable(
            credits.select("title", "person_id", "cohort", "episode", "billing"),
            "title",
        )
        .join(title_lookup.rows, title_lookup.count)
        .groupBy(F.col("preferred").alias("title"), "year", "person_id", "cohort")
        .agg(
            F.count("*").alias("credits"),
            F.count_distinct("episode").alias("episodes"),
            F.min("billing").alias("billing"),
        )
    )


def _most_frequent_value(counts: DataFrame, value: Column) -> DataFrame:
    totals = (
        counts.where(value.isNotNull())
        .groupBy("work", value)
        .agg(F.sum("count").alias("n"))
    )
    return totals.groupBy("work").agg(F.min_by(value, F.struct(-F.col("n"), value)))
