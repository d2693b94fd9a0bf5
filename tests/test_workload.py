"""Tests that operators return exact results with bounded work, using synthetic casts and names."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from castgraph.jobs import editions
from castgraph.learning.embeddings import embed_people
from castgraph.operators import requests
from castgraph.operators.chains import find_articulation_points
from castgraph.operators.communities import merge_home_groups
from castgraph.operators.diameter import diameter_bounds
from castgraph.operators.graph import build_graph
from castgraph.operators.homes import HomeGroups
from castgraph.operators.joins import (
    BLOCK_SIZE,
    BROADCAST_ROWS_SETTING,
    ReusableJoinTable,
)
from castgraph.operators.names import within_one_edit
from castgraph.sources.tables import SCHEMAS
from castgraph.streaming.graph import Distances, FirstCollaborations
from castgraph.workspace import stage
from tests.brute_force import edit_distance
from tests.running import staged_counts
from tests.samples import START, make_df


class ShuffleMeter:
    """Track shuffled rows and bytes for table writes in a session with broadcast joins disabled."""

    def __init__(self, spark):
        self.spark = spark.newSession()
        self.spark.conf.set(BROADCAST_ROWS_SETTING, "0")
        self.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        self.spark.conf.set("spark.sql.adaptive.enabled", "false")
        self.rows = self.bytes = 0

    def add(self, plan):
        if plan.nodeName() == "Exchange":
            self.rows += plan.metrics().apply("shuffleRecordsWritten").value()
            self.bytes += plan.metrics().apply("shuffleBytesWritten").value()
        for i in range(plan.children().size()):
            self.add(plan.children().apply(i))

    def graph(self, casts):
        graph = make_graph(self.spark, casts)
        self.rows = self.bytes = 0
        return graph


@pytest.fixture
def meter(spark, monkeypatch):
    meter = ShuffleMeter(spark)
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        if writer._df.sparkSession is meter.spark:
            plan = writer._df.select("*")._jdf.queryExecution().executedPlan()
            plan.execute().count()
            meter.add(plan)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return meter


def make_cast_df(spark, casts):
    rows = [(str(title), person) for title, cast in enumerate(casts) for person in cast]
    return make_df(spark, rows, "title STRING, person_id BIGINT")


def make_graph(spark, casts):
    return build_graph(make_cast_df(spark, casts))


def test_first_collaborations_are_exact_and_shuffle_each_pair_once_per_batch(
    meter, tmp_path
):
    rng = random.Random(7)
    casts = [rng.sample(range(400), size) for size in [BLOCK_SIZE + 9, *[40] * 30]]
    job, first_entered_at = FirstCollaborations(meter.spark, str(tmp_path)), {}
    for batch_id in range(2):
        rows = [
            (str(title), person, START + timedelta(hours=rng.randrange(9)))
            for title, cast in enumerate(casts)
            for person in (cast if batch_id else cast[::2])
        ]
        schema = "title STRING, person_id BIGINT, entered_at TIMESTAMP"
        job.store(make_df(meter.spark, rows, schema), batch_id)
        first_entered_at |= {
            row[:2]: min(row[2], first_entered_at.get(row[:2], row[2])) for row in rows
        }
    earliest_by_pair = {}
    for title, cast in enumerate(casts):
        for pair in combinations(sorted(cast), 2):
            collaboration = max(
                first_entered_at[str(title), person] for person in pair
            ), str(title)
            earliest_by_pair[pair] = min(
                collaboration, earliest_by_pair.get(pair, collaboration)
            )
    actual = sorted(tuple(row.values()) for row in job.result().toArrow().to_pylist())
    assert actual == sorted(
        pair + collaboration for pair, collaboration in earliest_by_pair.items()
    )
    assert meter.rows / len(earliest_by_pair) < 2.5


def test_inter_group_edges_are_staged_once_per_group_pair(spark):
    trios = [[3 * group, 3 * group + 1, 3 * group + 2] for group in range(20)]
    home_groups = HomeGroups(
        make_graph(spark, [*trios, *combinations(range(0, 60, 3), 2)])
    )
    home_groups.bridges()
    with staged_counts() as counts:
        _, modularity = merge_home_groups(home_groups, max_passes=0)
    assert modularity == pytest.approx(60 / 250 - 1 / 20)
    assert max(counts) == 20 + 190


def test_embeddings_shuffle_less_than_one_vector_per_membership(meter):
    rng = random.Random(10)
    casts = [rng.sample(range(1500), rng.choice([20, 50])) for _ in range(80)]
    graph = meter.graph(casts)
    actual = dict(stage(embed_people(graph)).rows.collect())
    init_exprs = (f"xxhash64(id, 'x{dim}') / pow(2, 63)" for dim in range(32))
    vectors = dict(
        enumerate(np.array(meter.spark.range(1500).selectExpr(*init_exprs).collect()))
    )
    for _ in range(2):
        totals = {}
        for cast in casts:
            cast_sum = sum(vectors[person] for person in cast)
            contribution = cast_sum / np.linalg.norm(cast_sum) * (len(cast) - 1) ** 0.5
            totals |= {person: totals.get(person, 0) + contribution for person in cast}
        vectors = {
            person: total / np.linalg.norm(total) for person, total in totals.items()
        }
    assert actual.keys() == vectors.keys()
    np.testing.assert_allclose(
        [actual[p] for p in vectors], list(vectors.values()), atol=1e-12
    )
    assert meter.bytes / graph.size < 200


def test_records_without_updates_are_cleaned_once_for_all_editions(spark, tmp_path):
    timestamps = [datetime(2019, month, 1, tzinfo=UTC) for month in (1, 2)]
    texts = ["Ann\tB (2012)", "Seed\tB (2012)"]
    updates = [(n, 1, "put", texts[n], ts, ts) for n, ts in enumerate(timestamps)]
    names = [(2, "Seed"), *((1, f"Extra {n}") for n in range(50))]
    records = [
        (cohort, n, f"{name}\tA (2012)") for n, (cohort, name) in enumerate(names)
    ]
    session = spark.newSession()
    row_counts = []
    original_clean = editions.catalogue_from_records

    def spy_clean(df, **kwargs):
        if df.sparkSession is session:
            row_counts.append(df.count())
        return original_clean(df, **kwargs)

    with mock.patch.object(editions, "catalogue_from_records", spy_clean):
        report_df = editions.MonthlyReports(session, str(tmp_path), "Seed").publish(
            make_df(
                session, records, "cohort INT, record_no BIGINT, record_text STRING"
            ),
            make_df(session, updates, SCHEMAS["record_updates"]),
        )
    # In February, a person with the same name in the lower cohort becomes the origin.
    result_df = (
        report_df.where("n > 0")
        .orderBy("edition")
        .select("cohort", "distance", "n", "linked")
    )
    assert result_df.collect() == [(1, 1, 50, 50), (1, 1, 1, 52)]
    assert sum(row_counts) == len(records) + 1 + 2


def test_small_cast_pairs_are_generated_without_join(meter):
    rng = random.Random(14)
    casts = [rng.sample(range(900), 2) for _ in range(1000)]
    home_groups = HomeGroups(meter.graph(casts))
    group_by_person = dict(home_groups.rows.collect())
    inter_group_edges = {
        tuple(sorted(cast))
        for cast in casts
        if group_by_person[cast[0]] != group_by_person[cast[1]]
    }
    result_df = home_groups.bridges().where("src < dst").select("src", "dst")
    assert sorted(result_df.collect()) == sorted(inter_group_edges)
    assert meter.rows / home_groups.graph.size < 4.5


def test_large_batch_does_not_shuffle_all_memberships_on_every_hop(meter, tmp_path):
    unreachable_casts = [range(100, 200)] * 100
    memberships_df = make_cast_df(
        meter.spark, [[0, 1], [1, 2], [2, 3], [3, 4], *unreachable_casts]
    )
    job = Distances(meter.spark, str(tmp_path), origin=0, max_hops=3)
    job.store(memberships_df, 0)
    assert sorted(job.result().collect()) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert meter.rows / memberships_df.count() < 5


def test_hot_keys_are_detected_without_shuffling_every_key(meter):
    skewed_df = meter.spark.range(32_000).selectExpr("if(id < 5000, -1, id) AS key")
    assert ReusableJoinTable(skewed_df, "key").hot_keys.rows.collect() == [(-1, 3)]
    assert meter.rows < 1000


def test_fuzzy_name_matching_does_not_shuffle_every_deletion_variant(meter):
    rng = random.Random(17)
    names = ["".join(rng.choices("abcdefgh", k=24)) for _ in range(120)]
    names += [name[:i] + name[i + 1 :] for i, name in enumerate(names[:24])]
    names += [name[:i] + "z" + name[i + 1 :] for i, name in enumerate(names[:24])]
    names += [f"ab{number}" for number in range(10, 100)]
    names_df = make_df(meter.spark, [(name,) for name in names], "name STRING")
    actual = stage(within_one_edit(names_df, names_df.toDF("other"))).rows.collect()
    candidate_pairs = (
        (a, b) for a in names for b in names if a[0] == b[0] or a[-1] == b[-1]
    )
    assert sorted(actual) == sorted(
        (a, b, n) for a, b in candidate_pairs if (n := edit_distance(a, b)) <= 1
    )
    assert meter.rows / len(names) < 24


def test_diameter_bounds_do_not_shuffle_one_row_per_person_per_search(meter):
    graph = meter.graph([range(2000), [0, -1], [-1, -2], [1, -3]])
    with mock.patch.object(type(graph.rows), "first", autospec=True) as mock_first:
        mock_first.side_effect = lambda df: (
            stage(df.toDF("bound")).rows if df.sparkSession is meter.spark else df
        ).head()
        (actual,) = diameter_bounds(graph, origin=-2, slack=0).collect()
    assert actual == (2003, 4, 4, 4)
    assert meter.rows / graph.size < 32


def test_articulation_points_are_found_using_spanning_tree_of_titles(spark):
    rng = random.Random(21)
    casts = [rng.sample(range(70), rng.randint(2, 3)) for _ in range(45)]
    casts += [[casts[0][0], *range(100, 400)], [399, 400]]
    origin = casts[0][1]

    def count_reachable(excluded=None):
        visited, size = {origin}, 0
        while size < len(visited):
            size = len(visited)
            visited = visited.union(
                *(cast for cast in casts if visited & set(cast))
            ) - {excluded}
        return len(visited)

    people = set().union(*casts) - {origin}
    dependent_counts = {
        person: count_reachable() - count_reachable(person) - 1 for person in people
    }
    graph = make_graph(spark, casts)
    with staged_counts() as counts:
        actual = dict(find_articulation_points(graph, origin).collect())
    assert actual == {
        person: dependents
        for person, dependents in dependent_counts.items()
        if dependents > 0
    }
    assert sum(counts) / graph.size < 4


def test_rarely_requested_people_do_not_trigger_full_graph_search(spark, monkeypatch):
    session = spark.newSession()
    source_ids = []
    original_search = requests.search_lanes

    def spy_search(graph, seeds, max_hops):
        if graph.spark is session:
            source_ids.extend(row.person_id for row in seeds.collect())
        return original_search(graph, seeds, max_hops)

    monkeypatch.setattr(requests, "search_lanes", spy_search)
    graph = make_graph(session, [range(2000), [1, 2000], [2, 2001]])
    expected = [(0, other, 1) for other in range(1, 2000)] + [(5, 6, 1), (7, 2000, 2)]
    pairs = [row[:2] for row in expected] + [(2000, 2001)]
    requests_df = make_df(session, pairs, "person_a BIGINT, person_b BIGINT")
    assert (
        sorted(requests.pair_distances(graph, requests_df, max_hops=2).collect())
        == expected
    )
    assert source_ids == [0]
