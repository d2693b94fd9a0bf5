"""Tests for parsing and cleaning credits and records. The malformed credits are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castgraph.operators.cleaning import (
    CleaningRules,
    extract_years,
    get_cleaned_credits,
    parse_records,
)
from tests.samples import make_df

# Each case is (credit, year, strict title, lenient title). A None title means it is dropped.
CREDIT_CASES = [
    ("Alpha (2012)  [Lead]  <1>\n", 2012, "Alpha (2012)", "Alpha (2012)"),
    ("Alpha (2012)", 2012, "Alpha (2012)", "Alpha (2012)"),
    ("Alpha (2012)\n", None, None, "Alpha (2012)"),
    ("Alpha (2012)\r\n", None, None, "Alpha (2012)"),
    ("Old (2010)  [X]", 2010, None, None),
    ("Low (2011)  [X]", 2011, "Low (2011)", "Low (2011)"),
    ("High (2016)  [X]", 2016, "High (2016)", "High (2016)"),
    ("New (2017)  [X]", 2017, None, None),
    ('"Show" (2012) {Pilot (#1.1)}  [X]', 2012, None, None),
    (' "Pad" (2012)  [X]', 2012, None, None),
    ('Say "Hi" (2012)  [X]', 2012, 'Say "Hi" (2012)', 'Say "Hi" (2012)'),
    ("Tele (2013) (TV)  [X]", 2013, "Tele (2013)", "Tele (2013)"),
    ("Game (2013) (VG)\n", 2013, "Game (2013)", "Game (2013)"),
    ("Twin (2014/II)  [X]", 2014, "Twin (2014/II)", "Twin (2014/II)"),
    ("Lost (????)  [X]", None, None, None),
    ("Glued(2012)  [X]", None, None, None),
    ("Room (1999) (2013)  [X]", 1999, None, None),
    ("Long (20123)  [X]", 2012, "Long (20123)", "Long (20123)"),
    (
        "Night (Part One) (2014)  [X]",
        2014,
        "Night (Part One)",
        "Night (Part One) (2014)",
    ),
    ("(500) Steps (2012)  [X]", 2012, "(500)", "(500) Steps (2012)"),
    ("Star *(2012) (2013)  [X]", 2013, "Star *(2012)", "Star *(2012) (2013)"),
    ("Digits (٢٠١٢)", None, None, None),
    ("Broken (2012\n)", 2012, "", None),
    ("Wordy " * 20_000 + "(2012)", 2012, *["Wordy " * 20_000 + "(2012)"] * 2),
]
CREDIT_FRAGMENTS = [
    "(",
    ")",
    " ",
    " ",
    "\n",
    "2012",
    "199",
    "(2014)",
    "x",
    "/",
    '"',
    "*",
]


def make_records_df(spark, credits):
    rows = [
        (record_no, f"Name\t\t{credit}") for record_no, credit in enumerate(credits)
    ]
    return make_df(spark, rows, "record_no BIGINT, record_text STRING")


def test_extracts_year_from_first_year_token(spark):
    years_df = extract_years(
        parse_records(make_records_df(spark, [case[0] for case in CREDIT_CASES]))
    )
    assert [row.year for row in years_df.orderBy("record_no").collect()] == [
        case[1] for case in CREDIT_CASES
    ]


@pytest.mark.parametrize("lenient", [False, True])
def test_cleaning_filters_credits_and_extracts_titles(spark, lenient):
    records_df = make_records_df(spark, [case[0] for case in CREDIT_CASES])
    cleaned_df = get_cleaned_credits(records_df, CleaningRules(lenient=lenient))
    titles = dict(cleaned_df.select("record_no", "title").collect())
    assert [titles.get(n) for n in range(len(CREDIT_CASES))] == [
        case[2 + lenient] for case in CREDIT_CASES
    ]


def test_year_range_is_configurable(spark):
    records_df = make_records_df(spark, [case[0] for case in CREDIT_CASES])
    cleaned_df = get_cleaned_credits(
        records_df, CleaningRules(first_year=1999, last_year=2010)
    )
    assert sorted(row.title for row in cleaned_df.collect()) == [
        "Old (2010)",
        "Room (1999)",
    ]
    with pytest.raises(ValueError):
        CleaningRules(first_year=2016, last_year=2011)


def reference_parse_year(credit):
    for token in credit.split(" "):
        if len(token) >= 6 and token[0] + token[-1] == "()" and token[1:5].isdigit():
            return int(token[1:5])
    return None


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_year_regex_matches_reference_parser(spark, rng):
    credits = [
        "".join(rng.choices(CREDIT_FRAGMENTS, k=rng.randint(1, 9))) for _ in range(2000)
    ]
    for row in extract_years(parse_records(make_records_df(spark, credits))).collect():
        assert row.year == reference_parse_year(row.credit), row.credit
