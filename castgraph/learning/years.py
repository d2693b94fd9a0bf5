"""Estimate a title's year from the other titles of its cast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.graph import CastGraph

# The variance, in years squared, assumed for a career with only one known title.
_PRIOR_VARIANCE = 16.0


def estimate_title_years(graph: CastGraph) -> DataFrame:
    """Return each title's ``known_year`` and a leave-one-out ``estimated_year``.

    Each cast member contributes the mean year of their other titles, weighted by its precision
    (inverse variance), so short careers with many titles weigh most. If the cast has no other dated
    titles, the estimate falls back to the mean of all other titles. A title is left out by
    subtracting it from per-person totals, which avoids a self-join of titles.
    """
    min_year, max_year, year_count, year_sum = graph.titles.agg(
        F.min("year"), F.max("year"), F.count("year"), F.sum("year")
    ).first()
    own_count = F.col("year").isNotNull().cast("int")
    own_year = F.coalesce(F.col("year").cast("double"), F.lit(0.0))
    career_stats = graph.rows.groupBy("person_id").agg(
        F.sum(own_count).alias("count"),
        F.sum(own_year).alias("sum"),
        F.sum(own_year * own_year).alias("squares"),
    )
    other_count = F.col("count") - own_count
    mean_year = (F.col("sum") - own_year) / other_count
    sum_sq_deviations = (
        F.col("squares") - own_year * own_year - other_count * mean_year * mean_year
    )
    precision = (
        other_count
        * other_count
        / ((sum_sq_deviations + _PRIOR_VARIANCE) * (other_count + 1))
    )
    cast_estimates = (
        graph.titles_of(career_stats)
        .where(other_count > 0)
        .groupBy("title_id")
        .agg((F.sum(mean_year * precision) / F.sum(precision)).alias("voted"))
    )
    fallback_year = F.try_divide(F.lit(year_sum) - own_year, year_count - own_count)
    estimate = F.least(
        F.greatest(F.coalesce("voted", fallback_year), F.lit(min_year)), F.lit(max_year)
    )
    return graph.titles.join(cast_estimates, "title_id", "left").select(
        "title", F.col("year").alias("known_year"), estimate.alias("estimated_year")
    )
