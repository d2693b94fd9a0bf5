"""Assign integer ids to the people in the credit lists, and look people up by name.

A person's natural key is their cohort and name: records that share both belong to the same person.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_records,
    drop_records_without_credits,
)
from castgraph.operators.frames import number_rows
from castgraph.workspace import stage

PERSON_KEY = ["cohort", "name"]


class UnknownOriginError(ValueError):
    """Raised when no person matches the name given as the origin for distances."""


def stage_filmographies(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean and stage records as ``(cohort, name, titles)`` so that reuse doesn't recompute them."""
    cleaned = stage(clean_records(records, rules).select("cohort", "name", "titles"))
    return drop_records_without_credits(cleaned.rows, "titles")


def assign_ids(filmographies: DataFrame) -> DataFrame:
    """Assign sequential ids from 0 by cohort and name, regardless of input order or partitioning."""
    people = filmographies.select(PERSON_KEY).distinct()
    return number_rows(people, PERSON_KEY, "person_id", start=0)


def build_filmographies_with_ids(credits: DataFrame) -> DataFrame:
    """Aggregate cleaned credits into sorted ``titles`` per person.

    The ``id`` column matches the ids from :func:`assign_ids`.
    """
    titles = F.sort_array(F.collect_set("title")).alias("titles")
    filmographies = stage(credits.groupBy(PERSON_KEY).agg(titles)).rows
    numbered = number_rows(filmographies, PERSON_KEY, "id", start=0)
    return numbered.select("id", "cohort", "name", "titles")


def people_dimension(ids: DataFrame) -> DataFrame:
    """Build the id-to-name dimension table, using the schema of the catalogue's ``people``."""
    return ids.select("person_id", F.col("name").alias("person_name"), "cohort")


def encode_filmographies(filmographies: DataFrame, ids: DataFrame) -> DataFrame:
    """Replace the cohort and name of each record with the person's id."""
    return filmographies.join(ids, PERSON_KEY).select("person_id", "titles")


def explode_appearances(encoded: DataFrame) -> DataFrame:
    """Explode filmographies into one ``(person_id, title)`` row per cleaned credit."""
    return encoded.select("person_id", F.explode("titles").alias("title"))


def catalogue_from_records(
    records: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    renumbered: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Convert raw records into the ``people`` and ``appearances`` used by the graph operators.

    ``renumbered`` is an optional expression that derives replacement unique ids from ``cohort``
    and the dense ``person_id``.
    """
    filmographies = stage_filmographies(records, rules)
    ids = assign_ids(filmographies)
    if renumbered is not None:
        ids = ids.withColumn("person_id", renumbered)
    return people_dimension(ids), explode_appearances(
        encode_filmographies(filmographies, ids)
    )


def lookup_seed(people: DataFrame, name: str) -> DataFrame:
    """Return at most one row: the smallest ``person_id`` whose name matches exactly."""
    matches = people.where(F.col("person_name") == name)
    return matches.select("person_id").orderBy("person_id").limit(1)


def find_origin(people: DataFrame, name: str) -> int:
    """Return the id to measure distances from, or raise :class:`UnknownOriginError` if not found."""
    seed_row = lookup_seed(people, name).first()
    if seed_row is None:
        raise UnknownOriginError(
            f"Cannot measure distances from {name!r}: no such person."
        )
    return seed_row.person_id
