"""Text normalisation helpers for matching names and titles."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_text(text: Column) -> Column:
    """Normalise text to Unicode NFC, lowercase it and trim surrounding spaces.

    This needs a UDF because Spark has no built-in Unicode normalisation, so apply it to distinct
    values where possible.
    """

    # A nested UDF is serialised by value, so executors do not need this package installed.
    @F.pandas_udf("string")
    def normalise_and_lower(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return F.trim(normalise_and_lower(text))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based ``position``. Position 0 leaves the text unchanged."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))
