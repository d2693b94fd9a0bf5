"""Counts, shares and name lists from *labelled distances*: linked people with cohort and distance.

The origin and unreached people are included in denominators but not in numerators. A share with a
zero denominator is null. Each summary aggregates its input once, so window functions only process
one row per cohort and distance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castgraph.defaults import COHORT_NAMES, COHORTS, ALL_COHORTS, MAX_HOPS
from castgraph.operators.frames import count_in_grid, number_rows

_EXCLUDED_BUCKET = 0


def select_cohort(labelled: DataFrame, cohort: int) -> DataFrame:
    """Filter to the people in the given cohort."""
    return labelled.where(F.col("cohort") == cohort)


def cohort_totals(people: DataFrame) -> DataFrame:
    """Return each cohort's size ``n``, the overall ``total`` and its percentage ``pct``."""
    sizes = count_in_grid(people, cohort=COHORTS)
    totals = sizes.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return totals.withColumn("pct", _percent("n", "total"))


def distance_histogram(labelled: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Count people per cohort at each distance from 1 to ``max_hops``, including empty buckets."""
    return distance_shares(labelled, max_hops).drop("pct")


def distance_shares(labelled: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return the distance histogram with each bucket's percentage of its cohort as ``pct``."""
    return bucket_shares(distance_buckets(labelled, max_hops))


def bucket_shares(buckets: DataFrame) -> DataFrame:
    """Compute :func:`distance_shares` from the output of :func:`distance_buckets`."""
    with_totals = buckets.withColumn(
        "total", F.sum("n").over(Window.partitionBy("cohort"))
    )
    return with_totals.where(F.col("distance") != _EXCLUDED_BUCKET).select(
        "cohort", "distance", "n", _percent("n", "total").alias("pct")
    )


def reach_ratios(labelled: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return the count and ratio of people 1 to ``max_hops`` hops away, per cohort and overall."""
    return bucket_ratios(distance_buckets(labelled, max_hops))


def bucket_ratios(buckets: DataFrame) -> DataFrame:
    """Compute :func:`reach_ratios` from the output of :func:`distance_buckets`."""
    reached = F.sum(
        F.when(F.col("distance") != _EXCLUDED_BUCKET, F.col("n")).otherwise(0)
    )
    with_overall = buckets.withColumn(
        "cohort", F.explode(F.array("cohort", F.lit(ALL_COHORTS)))
    )
    totals = with_overall.groupBy("cohort").agg(
        reached.alias("reached"), F.sum("n").alias("total")
    )
    names = (
        F.when(F.col("cohort") == cohort, name) for cohort, name in COHORT_NAMES.items()
    )
    return totals.select(
        "cohort",
        F.coalesce(*names, F.lit("all")).alias("scope"),
        "reached",
        "total",
        F.try_divide("reached", "total").alias("ratio"),
    )


def people_at_distance(labelled: DataFrame, distance: int = MAX_HOPS) -> DataFrame:
    """Return the people at exactly the given distance."""
    at_distance = labelled.where(F.col("distance") == distance)
    return at_distance.select("cohort", "person_id", "person_name")


def numbered_roster(people: DataFrame) -> DataFrame:
    """Assign each person a 1-based ``position`` within their cohort, ordered by name, then id."""
    numbered = number_rows(
        people, ["person_name", "person_id"], "position", by=["cohort"]
    )
    return numbered.select("cohort", "position", "person_id", "person_name")


def distance_buckets(labelled: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Count people per cohort and distance. The origin and unreached people share one bucket."""
    distance = F.col("distance")
    bucket = F.when(distance.between(1, max_hops), distance).otherwise(_EXCLUDED_BUCKET)
    bucketed = labelled.withColumn("distance", bucket)
    return count_in_grid(bucketed, cohort=COHORTS, distance=range(max_hops + 1))


def _percent(numerator_col: str, denominator_col: str) -> Column:
    return F.try_divide(F.col(numerator_col) * 100, denominator_col)
