"""Render the catalogue in the credit list format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.functions.credits import (
    CREDIT_SEPARATOR,
    FIELD_SEPARATOR,
    sanitise_field,
)
from castgraph.operators.graph import is_valid_appearance


def render_records(appearances: DataFrame, people: DataFrame) -> DataFrame:
    """Render one ``record_text`` for each known person with at least one title.

    Each record lists one credit per title, sorted by title.
    """
    roles = (
        appearances.where(is_valid_appearance())
        .groupBy("person_id", "title")
        .agg(F.coalesce(F.min("role_name"), F.lit("")).alias("role_name"))
    )
    credit = sanitise_field(
        F.concat("title", F.lit("  ["), "role_name", F.lit("]"))
    ).alias("credit")
    filmographies = roles.groupBy("person_id").agg(
        F.sort_array(F.collect_list(F.struct("title", credit))).alias("entries")
    )
    record_text = F.concat(
        sanitise_field(F.col("person_name")),
        F.lit(FIELD_SEPARATOR),
        F.array_join("entries.credit", CREDIT_SEPARATOR),
    ).alias("record_text")
    return people.join(filmographies, "person_id").select(
        "person_id", "cohort", record_text
    )
