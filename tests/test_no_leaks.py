"""Data leakage tests: changing held-out data must not change a model's predictions."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from castgraph.plans import models
from tests.brute_force import catalogue, read_rows
from tests.comparison import assert_same_rows
from tests.samples import get_sample_dir, write_tables


def run_before_and_after_change(spark, query, output_dir, get_overrides):
    """Return the query's rows on the sample, before and after overriding appearance fields."""
    sample_dir = get_sample_dir("sf0.001")
    rows = read_rows(sample_dir, "appearances")
    modified_dir = write_tables(
        output_dir,
        appearances=[(row | get_overrides(row)).values() for row in rows[::-1]],
    )
    with ThreadPoolExecutor() as pool:
        return pool.map(
            lambda data_dir: query(spark, data_dir).collect(),
            [sample_dir, modified_dir],
        )


@pytest.mark.parametrize(
    "query",
    [
        models.predict_active_people,
        models.predict_repeat_collaborations,
        models.predict_new_collaborators,
    ],
)
def test_forecasts_ignore_future_data(spark, tmp_path, query):
    future_titles = set(
        catalogue(get_sample_dir("sf0.001")).titles_of_years(2016, 2018)
    )

    def reassign_future_credit(row):
        is_future_credit = (
            row["person_id"] is not None and row["title"] in future_titles
        )
        return {"person_id": row["credit_id"] % 7} if is_future_credit else {}

    assert_same_rows(
        *run_before_and_after_change(spark, query, tmp_path, reassign_future_credit)
    )


def test_cast_recommendations_ignore_holdout_members(spark, tmp_path):
    casts = catalogue(get_sample_dir("sf0.001")).casts
    holdout = {
        (title, max(cast, key=cast.get))
        for title, cast in casts.items()
        if len(cast) >= 5
    }

    def mask_holdout(row):
        return {"person_id": -1} if (row["title"], row["person_id"]) in holdout else {}

    assert_same_rows(
        *run_before_and_after_change(
            spark, models.recommend_cast, tmp_path, mask_holdout
        )
    )


def test_title_year_estimate_ignores_its_own_label(spark, tmp_path):
    title = max(catalogue(get_sample_dir("sf0.001")).titles_of_years(2012, 2012))

    def override_year(row):
        return {"release_year": 2001} if row["title"] == title else {}

    results = run_before_and_after_change(
        spark, models.estimate_title_years, tmp_path, override_year
    )
    before, after = (
        next(row for row in rows if row.title == title) for rows in results
    )
    assert after.known_year == 2001
    assert after.estimated_year == pytest.approx(before.estimated_year)
