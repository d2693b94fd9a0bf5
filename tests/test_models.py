"""Evaluate the models on held-out data."""

from collections import Counter, defaultdict
from itertools import combinations, islice
from statistics import median

import numpy as np
import pandas as pd
import pytest

from castgraph.learning import forecasts
from castgraph.plans import models
from castgraph.plans.inputs import load_catalogue_graph
from tests.brute_force import catalogue, read_rows
from tests.running import parametrize_query
from tests.samples import get_sample_dir

DATASETS = ("medium", "awkward", "sparse", "bare")
PAST, FUTURE = (0, 2015), (2016, 2018)


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


def assert_good_forecast(probabilities, last_years, labels) -> None:
    assert area_under_curve(probabilities, labels) >= area_under_curve(
        last_years, labels
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), rel=0.3)


def get_ranked_candidates(rows: list[tuple]) -> dict:
    """Return each key's candidates in rank order, asserting that ranks and scores agree."""
    ranked = defaultdict(list)
    for key, rank, candidate, score in sorted(rows):
        assert rank == len(ranked[key]) + 1 and np.isfinite(score)
        assert rank == 1 or score <= ranked[key][-1][1]
        ranked[key].append((candidate, score))
    return {
        key: [candidate for candidate, _ in entries] for key, entries in ranked.items()
    }


def assert_complete_recommendations(
    recommendations: dict, candidates: set, excluded: dict
) -> None:
    assert set(recommendations) <= set(excluded)
    for key, excluded_ids in excluded.items():
        recommended = recommendations.get(key, [])
        assert (
            len(set(recommended))
            == len(recommended)
            == min(10, len(candidates) - len(excluded_ids))
        )
        assert all(
            person in candidates and person not in excluded_ids
            for person in recommended
        )


def lift_over_popularity(
    recommendations: dict, popularity: dict, excluded: dict, relevant: dict
) -> float:
    popular = sorted(popularity, key=lambda person: (-popularity[person], person))
    hits = sum(not relevant[key].isdisjoint(recommendations[key]) for key in relevant)
    baseline_hits = sum(
        not relevant[key].isdisjoint(
            islice((p for p in popular if p not in excluded[key]), 10)
        )
        for key in relevant
    )
    return hits / baseline_hits


@parametrize_query(models.predict_active_people, *DATASETS)
def test_activity_forecast_scores_every_person_with_history(outcome):
    data = catalogue(outcome.data_dir)
    years_by_person = defaultdict(list)
    for title in data.titles_of_years(*PAST):
        for person in data.casts[title]:
            years_by_person[person].append(data.years[title])
    expected = sorted(
        (person, len(years), max(years)) for person, years in years_by_person.items()
    )
    assert sorted(row[:3] for row in outcome.rows) == expected
    assert all(0 <= row[-1] <= 1 for row in outcome.rows)


@parametrize_query(models.predict_active_people, "medium")
def test_activity_forecast_beats_recency_and_is_calibrated(outcome):
    data = catalogue(outcome.data_dir)
    active = {
        person
        for title in data.titles_of_years(*FUTURE)
        for person in data.casts[title]
    }
    people, _, last_years, probabilities = zip(*outcome.rows)
    assert_good_forecast(
        probabilities, last_years, [person in active for person in people]
    )


@parametrize_query(models.predict_repeat_collaborations, *DATASETS)
def test_repeat_forecast_scores_every_pair_with_history(outcome):
    data = catalogue(outcome.data_dir)
    years_by_pair = defaultdict(list)
    for title in data.titles_of_years(*PAST):
        for pair in combinations(sorted(data.casts[title]), 2):
            years_by_pair[pair].append(data.years[title])
    expected = sorted(
        (*pair, len(years), max(years)) for pair, years in years_by_pair.items()
    )
    assert sorted(row[:4] for row in outcome.rows) == expected
    assert all(0 <= row[-1] <= 1 for row in outcome.rows)


@pytest.mark.parametrize("first_year", [2013, 2014])
@pytest.mark.parametrize(
    "predict",
    [forecasts.predict_active_people, forecasts.predict_repeat_collaborations],
)
def test_short_history_forecast_matches_recency_baseline_and_is_calibrated(
    spark, predict, first_year
):
    data_dir = get_sample_dir("sf0.01")
    rows = predict(
        load_catalogue_graph(spark, data_dir).where(f"year >= {first_year}")
    ).collect()
    data = catalogue(data_dir)
    casts = [sorted(data.casts[title]) for title in data.titles_of_years(*FUTURE)]
    future = {key for cast in casts for key in combinations(cast, len(rows[0]) - 3)}
    labels = [row[:-3] in future for row in rows]
    *_, last_years, probabilities = zip(*rows)
    recency_auc = area_under_curve(last_years, labels)
    assert area_under_curve(probabilities, labels) >= recency_auc - 0.01
    assert 0.5 <= np.mean(probabilities) / np.mean(labels) <= 2


@parametrize_query(models.predict_repeat_collaborations, "medium")
def test_repeat_forecast_beats_recency_and_is_calibrated(outcome):
    data = catalogue(outcome.data_dir)
    future = data.links_of(data.titles_of_years(*FUTURE))
    *_, last_years, probabilities = zip(*outcome.rows)
    labels = [b in future.get(a, ()) for a, b, *_ in outcome.rows]
    assert_good_forecast(probabilities, last_years, labels)


@parametrize_query(models.predict_new_collaborators, *DATASETS)
def test_recommends_ten_new_collaborators_per_known_person(outcome):
    data = catalogue(outcome.data_dir)
    past = data.links_of(data.titles_of_years(*PAST))
    assert_complete_recommendations(
        get_ranked_candidates(outcome.rows), set(past), {p: {p, *past[p]} for p in past}
    )


@parametrize_query(models.predict_new_collaborators, "medium")
def test_collaborator_recommendations_beat_popularity_baseline(outcome):
    data = catalogue(outcome.data_dir)
    past, future = (
        data.links_of(data.titles_of_years(*years)) for years in (PAST, FUTURE)
    )
    new_links = {
        p: {q for q in future.get(p, ()) if q in past and q not in past[p]}
        for p in past
    }
    degrees = {person: len(neighbors) for person, neighbors in past.items()}
    excluded = {person: {person, *neighbors} for person, neighbors in past.items()}
    assert (
        lift_over_popularity(
            get_ranked_candidates(outcome.rows), degrees, excluded, new_links
        )
        >= 3
    )


def split_holdout_casts(data_dir: str) -> tuple[dict, dict, Counter]:
    """Return held-out and training members of casts of 5+, and training title counts per person."""
    casts = catalogue(data_dir).casts
    holdout = {
        title: {max(cast, key=cast.get)}
        for title, cast in casts.items()
        if len(cast) >= 5
    }
    train = {
        title: set(cast) - holdout.get(title, set()) for title, cast in casts.items()
    }
    title_counts = Counter(person for cast in train.values() for person in cast)
    return holdout, {title: train[title] for title in holdout}, title_counts


@parametrize_query(models.recommend_cast, *DATASETS)
def test_recommends_ten_non_members_per_eligible_cast(outcome):
    _, train, title_counts = split_holdout_casts(outcome.data_dir)
    assert_complete_recommendations(
        get_ranked_candidates(outcome.rows), set(title_counts), train
    )


@parametrize_query(models.recommend_cast, "medium")
def test_cast_recommendations_beat_popularity_baseline(outcome):
    holdout, train, title_counts = split_holdout_casts(outcome.data_dir)
    assert (
        lift_over_popularity(
            get_ranked_candidates(outcome.rows), title_counts, train, holdout
        )
        >= 6
    )


@parametrize_query(models.estimate_title_years, *DATASETS)
def test_estimated_years_cover_all_titles_and_stay_in_known_range(outcome):
    data = catalogue(outcome.data_dir)
    assert set(outcome.by_key()) == set(data.casts)
    known_years = sorted(data.years.values())
    for title, known, estimated in outcome.rows:
        assert known == data.years.get(title)
        assert (
            known_years[0] <= estimated <= known_years[-1]
            if known_years
            else estimated is None
        )


@parametrize_query(models.estimate_title_years, "medium")
def test_estimated_years_halve_median_baseline_error(outcome):
    known, estimated = np.array(
        [row[1:] for row in outcome.rows if row[1] is not None]
    ).T
    assert (
        np.abs(known - estimated).mean() <= 0.5 * np.abs(known - median(known)).mean()
    )


@parametrize_query(models.person_embeddings, "sample", "awkward", "sparse")
def test_linked_people_have_more_similar_embeddings(outcome):
    data = catalogue(outcome.data_dir)
    embeddings = outcome.by_key()
    vectors = np.array([embeddings[person] for person in data.links])
    assert vectors.shape == (len(embeddings), 32)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    pairs = np.triu_indices(len(vectors), 1)
    assert (
        area_under_curve((vectors @ vectors.T)[pairs], data.adjacency()[pairs] > 0)
        >= 0.9
    )


@parametrize_query(models.career_clusters, "medium", "awkward", "sparse")
def test_career_features_are_title_count_degree_and_year_span(outcome):
    data = catalogue(outcome.data_dir)
    titles_by_person = defaultdict(set)
    years_by_person = defaultdict(set)
    for row in read_rows(outcome.data_dir, "appearances"):
        if row["person_id"] is not None and row["title"] is not None:
            titles_by_person[row["person_id"]].add(row["title"])
            years_by_person[row["person_id"]] |= {row["release_year"]} - {None}
    spans = {
        person: max(years) - min(years) if years else 0
        for person, years in years_by_person.items()
    }
    expected = [
        (p, len(titles), len(data.links.get(p, ())), spans[p])
        for p, titles in titles_by_person.items()
    ]
    assert sorted(row[:4] for row in outcome.rows) == sorted(expected)


@parametrize_query(models.career_clusters, "medium", "awkward", "sparse")
def test_career_cluster_inertia_is_close_to_best_kmeans_restart(outcome):
    table = np.array(outcome.rows)
    points, clusters = np.log1p(table[:, 1:4]), table[:, 4]
    points /= np.where(np.ptp(points, axis=0), points.std(axis=0), 1)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels):
        return sum(
            points[labels == n].var(axis=0).sum() * np.sum(labels == n)
            for n in set(labels)
        )

    rng, inertias = np.random.default_rng(0), []
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(30):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = compute_centroids(labels)
        inertias.append(compute_inertia(labels))
    assert set(clusters) == {0, 1, 2, 3, 4}
    assert len(np.unique(table[:, 1:], axis=0)) == len(np.unique(points, axis=0))
    assert compute_inertia(clusters) <= 1.1 * min(inertias)


@pytest.mark.parametrize(
    "outcome",
    [(models.person_embeddings, "bare"), (models.career_clusters, "bare")],
    indirect=True,
)
def test_empty_appearances_return_no_rows(outcome):
    assert outcome.rows == []
