"""Parse and clean raw list records into filmographies.

A *record* is the text of one person's entry. A *profile* is its ``name`` and ``credits``, and a
*filmography* its ``name`` and cleaned ``titles``. Every step is a narrow transformation, so
cleaning needs no shuffle, and columns such as ``cohort`` and ``record_no`` pass through.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.defaults import ACTORS, ACTRESSES, FIRST_YEAR, LAST_YEAR
from castgraph.functions.credits import (
    extract_credit_billing,
    extract_credit_episode,
    extract_credit_medium,
    extract_credit_role,
    extract_credit_title,
    extract_credit_year,
    is_series,
    extract_record_fields,
    extract_record_name,
)
from castgraph.operators.frames import union_by_name


@dataclass(frozen=True)
class CleaningRules:
    """Rules for filtering credits and extracting their titles.

    Strict parsing drops a credit whose line ends right after its year, and truncates a title at its
    first bracket even if that starts a subtitle. ``lenient`` fixes both cases.
    """

    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    lenient: bool = False

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"The years {self.first_year} to {self.last_year} are no window."
            )

    def in_window(self, credit: Column) -> Column:
        """Return whether the credit's year is in range, or null if it has no year."""
        return extract_credit_year(credit, self.lenient).between(
            self.first_year, self.last_year
        )


DEFAULT_RULES = CleaningRules()


def tag_cohort(df: DataFrame, cohort: int) -> DataFrame:
    """Add a ``cohort`` column identifying the source list."""
    return df.withColumn("cohort", F.lit(cohort))


def union_cohorts(actors: DataFrame, actresses: DataFrame) -> DataFrame:
    """Union both lists, tagging each row with its cohort. Duplicates are preserved."""
    return union_by_name(tag_cohort(actors, ACTORS), tag_cohort(actresses, ACTRESSES))


def split_records(records: DataFrame) -> DataFrame:
    """Add the record's first tab-separated field as ``name`` and the others as ``credits``."""
    text = F.col("record_text")
    return records.withColumns(
        {"name": extract_record_name(text), "credits": extract_record_fields(text)}
    )


def drop_empty_credits(profiles: DataFrame) -> DataFrame:
    """Remove the empty fields produced by consecutive tabs."""
    return profiles.withColumn("credits", F.array_remove("credits", ""))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record into its ``name`` and non-empty ``credits``."""
    return drop_empty_credits(split_records(records))


def exclude_series(profiles: DataFrame) -> DataFrame:
    """Remove television series credits."""
    return profiles.withColumn(
        "credits", F.filter("credits", lambda credit: ~is_series(credit))
    )


def filter_years(
    profiles: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep credits within the configured year range. Undated credits are dropped."""
    return profiles.withColumn("credits", F.filter("credits", rules.in_window))


def drop_records_without_credits(
    profiles: DataFrame, column: str = "credits"
) -> DataFrame:
    """Drop records whose ``column`` array is empty."""
    return profiles.where(F.size(column) > 0)


def normalize_titles(
    profiles: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``titles``: each credit without its role, billing and other notes."""
    titles = F.transform(
        "credits", lambda credit: extract_credit_title(credit, rules.lenient)
    )
    return profiles.withColumn("titles", titles)


def clean_records(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return every record with its retained ``credits`` and ``titles``, both possibly empty."""
    return normalize_titles(
        filter_years(exclude_series(parse_records(records)), rules), rules
    )


def explode_credits(profiles: DataFrame) -> DataFrame:
    """Return one row per ``credit``, with its 1-based position in the record as ``credit_no``."""
    # The outer variant stops Spark from evaluating the array again just to check if it is empty.
    exploded = profiles.select(
        "*", F.posexplode_outer("credits").alias("credit_no", "credit")
    )
    non_null = exploded.where(F.col("credit").isNotNull()).drop("credits")
    return non_null.withColumn("credit_no", F.col("credit_no") + 1)


def extract_years(profiles: DataFrame, lenient: bool = False) -> DataFrame:
    """Return one row per credit with its ``year`` (null if undated) and ``title`` key."""
    credit = F.col("credit")
    return explode_credits(profiles).withColumns(
        {
            "year": extract_credit_year(credit, lenient),
            "title": extract_credit_title(credit, lenient),
        }
    )


def extract_details(profiles: DataFrame) -> DataFrame:
    """Return one row per credit with the medium, episode, role and billing that cleaning strips."""
    credit = F.col("credit")
    return explode_credits(profiles).withColumns(
        {
            "medium": extract_credit_medium(credit),
            "episode": extract_credit_episode(credit),
            "role_name": extract_credit_role(credit),
            "billing": extract_credit_billing(credit),
        }
    )


def get_cleaned_credits(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per retained credit, with its ``name``, ``year`` and ``title``."""
    return extract_years(
        filter_years(exclude_series(parse_records(records)), rules), rules.lenient
    )


def count_credits(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count retained ``credits`` by cohort, name and title."""
    cleaned = get_cleaned_credits(records, rules)
    return cleaned.groupBy("cohort", "name", "title").agg(F.count("*").alias("credits"))
