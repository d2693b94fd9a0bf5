"""Parse list records and credits such as ``Title (2014) (TV)  [Role]  <3>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions for the credit list format. "Blank" is any character up to U+0020.
# A year token is "(", four digits, an optional suffix and ")". Strict mode delimits tokens only by
# spaces, so a trailing line break prevents a match; lenient mode accepts any whitespace.
_BLANK_PATTERN = r"\A[\x00-\x20]*\z"
_PADDED_PATTERN = r"\A[\x00-\x20]|[\x00-\x20]\z"
_SERIES_PATTERN = r'\A[\x00-\x20]*"'
_STRICT_YEAR_PATTERN = r"\((?<![^ ]\()([0-9]{4})[^ ]*\)(?![^ ])"
_LENIENT_YEAR_PATTERN = r"\((?<!\S\()([0-9]{4})\S*\)(?!\S)"
_PAREN_GROUP_PATTERN = r"\(.*?\)"
_LAZY_PREFIX_PATTERN = r"\A(?s:.*?)"
_MEDIUM_PATTERN = r"\((TV|VG|V)\)"
_EPISODE_PATTERN = r"\{([^}]*)\}"
_ROLE_PATTERN = r"\[([^\]]*)\]"
_BILLING_PATTERN = r"<([0-9]{1,9})>"

FIELD_SEPARATOR = "\t"
CREDIT_SEPARATOR = "\n\t\t\t"


def extract_record_name(record: Column) -> Column:
    """Return the text before a record's first tab, unchanged."""
    return F.substring_index(record, FIELD_SEPARATOR, 1)


def extract_record_fields(record: Column) -> Column:
    """Return the tab-separated fields after the name, including empty fields."""
    return F.slice(F.split(record, FIELD_SEPARATOR), 2, F.octet_length(record))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces and control characters."""
    return text.rlike(_BLANK_PATTERN)


def is_padded(text: Column) -> Column:
    """Check whether the text starts or ends with a space or control character."""
    return text.rlike(_PADDED_PATTERN)


def is_series(credit: Column) -> Column:
    """Check whether a credit or title starts with a double quote, which marks a TV series."""
    return credit.rlike(_SERIES_PATTERN)


def extract_credit_year(credit: Column, lenient: bool = False) -> Column:
    """Return the year from the first year token, or null if there is none."""
    return F.regexp_extract(credit, _get_year_pattern(lenient), 1).try_cast("int")


def extract_credit_title(credit: Column, lenient: bool = False) -> Column:
    """Return the title key: the text through the first ``(...)``, or the year token if lenient."""
    end_pattern = _LENIENT_YEAR_PATTERN if lenient else _PAREN_GROUP_PATTERN
    return F.regexp_extract(credit, _LAZY_PREFIX_PATTERN + end_pattern, 0)


def extract_credit_work(credit: Column) -> Column:
    """Return the credited work: the text through the year token, plus ``(VG)`` for video games."""
    title_with_year = F.regexp_extract(
        credit, _LAZY_PREFIX_PATTERN + _STRICT_YEAR_PATTERN, 0
    )
    return F.concat(
        title_with_year, F.when(credit.contains("(VG)"), " (VG)").otherwise("")
    )


def extract_credit_medium(credit: Column) -> Column:
    """Return the medium: ``series``, ``TV``, ``V`` (video), ``VG`` (video game) or ``film``."""
    medium = F.coalesce(_extract_group(credit, _MEDIUM_PATTERN, 1), F.lit("film"))
    return F.when(is_series(credit), "series").otherwise(medium)


def extract_credit_episode(credit: Column) -> Column:
    """Return the episode from the first ``{...}``, or null if there is none."""
    return _extract_group(credit, _EPISODE_PATTERN, 1)


def extract_credit_role(credit: Column) -> Column:
    """Return the role from the first ``[...]``, or null if there is none."""
    return _extract_group(credit, _ROLE_PATTERN, 1)


def extract_credit_billing(credit: Column) -> Column:
    """Return the billing position from the last ``<number>``, or null if there is none."""
    return _extract_group(credit, _BILLING_PATTERN, -1).cast("int")


def sanitise_field(text: Column) -> Column:
    """Replace tabs and line breaks with spaces so they are not parsed as delimiters."""
    return F.translate(text, "\t\r\n", "   ")


def _get_year_pattern(lenient: bool) -> str:
    return _LENIENT_YEAR_PATTERN if lenient else _STRICT_YEAR_PATTERN


def _extract_group(text: Column, pattern: str, match_index: int) -> Column:
    """Return the capture group of the first (1) or last (-1) match.

    Returns null if nothing matches, and an empty string if the group is empty.
    """
    return F.try_element_at(
        F.regexp_extract_all(text, F.lit(pattern), 1), F.lit(match_index)
    )
