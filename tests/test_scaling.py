"""Scalability tests for the operators: partition balance, bounded work and partitioning reuse."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castgraph.operators import components
from castgraph.operators.frames import number_rows
from castgraph.operators.graph import build_graph
from castgraph.operators.homes import HomeGroups
from castgraph.operators.joins import BLOCK_SIZE, ReusableJoinTable, join_in_blocks
from castgraph.operators.links import Links
from castgraph.operators.listings import collaborator_pairs, list_links
from castgraph.operators.network import degree_distribution, graph_summary
from castgraph.operators.shortlists import top_k_allowed
from castgraph.operators.traversal import hops_from
from castgraph.operators.triangles import clustering_coefficients
from castgraph.plans import lists, network
from tests.running import staged_counts
from tests.samples import make_df, get_sample_dir

CAST_SCHEMA = "person_id BIGINT, title STRING"


@pytest.fixture
def unadaptive_spark(shuffling_spark):
    """Return a session with AQE disabled, so partitions are not coalesced or split at runtime."""
    session = shuffling_spark.newSession()
    for name, value in shuffling_spark.conf.getAll.items():
        if "roadcast" in name:
            session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_key_is_spread_across_partitions_and_shuffled_once(
    unadaptive_spark, capsys
):
    key = F.when(F.col("id") < 10_000, 0).otherwise(F.col("id")).alias("key")
    join_table = ReusableJoinTable(
        unadaptive_spark.range(30_000).select(key, "id"), "key"
    )
    probe_df = unadaptive_spark.range(30_000).toDF("key")
    with join_table.pinned():
        joined_df = join_table.join(probe_df, at_most=30_000)
        assert joined_df.count() == 30_000
        assert max_partition_fraction(joined_df) < 0.15
        plan_above_cache = get_query_plan(joined_df, capsys).split("InMemoryTableScan")[
            0
        ]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
    assert "InMemoryTableScan" not in get_query_plan(
        join_table.join(probe_df, at_most=30_000), capsys
    )


def test_block_join_spreads_large_group_across_partitions(unadaptive_spark):
    size = 16 * BLOCK_SIZE
    group_df = unadaptive_spark.range(size).select(
        "id", F.lit(1).alias("key"), F.lit(size).alias("n")
    )
    pairs_df = join_in_blocks(
        group_df, group_df.withColumnRenamed("id", "other"), ["key"], "other", "n"
    )
    assert pairs_df.count() == size**2
    assert max_partition_fraction(pairs_df) < 0.3


def test_hot_title_rows_are_repartitioned_before_replication(
    unadaptive_spark, monkeypatch
):
    shuffled_dfs = []
    original_repartition = type(unadaptive_spark.range(0)).repartition

    def spy_repartition(df, *args):
        if df.sparkSession is unadaptive_spark and "_block" in args:
            shuffled_dfs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(unadaptive_spark.range(0)), "repartition", spy_repartition)
    cast_df = unadaptive_spark.range(16 * BLOCK_SIZE)
    collaborator_pairs(
        cast_df.selectExpr("id AS credit_id", "id AS person_id", "'Crowd' AS title")
    )
    (replicated_df,) = shuffled_dfs
    assert max_partition_fraction(replicated_df) < 0.1


def test_graph_metrics_avoid_pair_enumeration_for_near_identical_large_casts(spark):
    cast_size = 50_000
    shared_cast_df = spark.range(cast_size).selectExpr(
        "id", "explode(array('Crowd', 'Sequel'))"
    )
    extra_rows = [(0, "Trio"), (1, "Trio"), (-1, "Trio"), (-2, "Sequel")]
    with staged_counts() as counts:
        graph = build_graph(
            make_df(spark, extra_rows, CAST_SCHEMA).union(shared_cast_df)
        )
        summary = graph_summary(graph).first()
        degrees = dict(degree_distribution(graph).select("degree", "people").collect())
    assert (summary.links, summary.largest_degree) == (
        (cast_size + 1) * cast_size // 2 + 2,
        cast_size + 1,
    )
    assert degrees == {2: 1, cast_size: cast_size - 1, cast_size + 1: 2}
    assert max(counts) <= graph.size


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_degrees_and_neighbour_sums_are_exact_for_overlapping_large_casts(
    request, session
):
    rng = random.Random(4)
    large_casts = [
        range(0, 90),
        range(20, 130),
        range(50, 120),
        [*range(10), *range(70, 150)],
    ]
    casts = large_casts + [
        rng.sample(range(170), rng.randint(2, 9)) for _ in range(150)
    ]
    rows = [
        (person, str(n), 2000 + (n % 4 > 2))
        for n, cast in enumerate(casts)
        for person in cast
    ]
    neighbours = defaultdict(set)
    for person, title, year in rows:
        for scope in (None, year):
            neighbours[scope, person] |= set(casts[int(title)]) - {person}

    graph = build_graph(
        make_df(
            request.getfixturevalue(session), rows, f"{CAST_SCHEMA}, release_year INT"
        )
    )
    links = Links(graph)
    degrees_df = (
        links.degrees().select(F.lit(None), "*").union(Links(graph, ["year"]).degrees())
    )
    assert {row[:2]: row[2] for row in degrees_df.collect()} == {
        k: len(v) for k, v in neighbours.items()
    }
    values_df = graph.people().selectExpr(
        "person_id", "person_id AS value", "person_id % 2 AS odd"
    )
    sums = links.neighbour_sums(values_df, graph.size, ["odd"], 2).collect()
    assert len(sums) > 300 and all(
        row.value
        == sum(
            other for other in neighbours[None, row.person_id] if other % 2 == row.odd
        )
        for row in sums
    )


def test_large_cast_is_not_expanded_into_pairs(spark):
    cast_size = 50_000
    large_cast_df = spark.range(cast_size).select("id", F.lit("Crowd"))
    small_cast_df = make_df(
        spark, [(0, "Trio"), (1, "Trio"), (-1, "Trio")], CAST_SCHEMA
    )
    graph = build_graph(small_cast_df.union(large_cast_df))
    assert HomeGroups(graph).meetings(both_away=False).count() == 3
    distance_counts_df = hops_from(graph, -1).groupBy("distance").count()
    assert dict(distance_counts_df.collect()) == {0: 1, 1: 2, 2: cast_size - 2}
    row = clustering_coefficients(graph).where("person_id = 0").first()
    assert (row.degree, row.triangles) == (
        cast_size,
        (cast_size - 1) * (cast_size - 2) // 2 + 1,
    )


def test_connected_components_converge_in_few_iterations_on_long_path(
    spark, monkeypatch
):
    merge_calls = []
    original_merge = components._merge_neighbours

    def spy_merge(edges, salt):
        if edges.sparkSession is session:
            merge_calls.append(salt)
        return original_merge(edges, salt)

    session = spark.newSession()
    monkeypatch.setattr(components, "_merge_neighbours", spy_merge)
    labels_df = components.label_components(
        session.range(5000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert [row["count"] for row in labels_df.groupBy("label").count().collect()] == [
        5001
    ]
    assert len(merge_calls) <= 12


def test_row_numbers_are_consecutive_without_moving_group_to_one_partition(
    unadaptive_spark,
):
    df = (
        unadaptive_spark.range(3000).repartition(7).withColumn("hot", F.col("id") >= 10)
    )
    numbered_df = number_rows(df, [F.desc("id")], "position", by=["hot"])
    assert all(
        r.position == (3000 if r.hot else 10) - r.id for r in numbered_df.collect()
    )
    assert len(numbered_df.inputFiles()) == 16


def test_top_k_allowed_scans_ranking_as_deep_as_needed(spark):
    ranking_df = spark.range(1, 101).select(
        F.col("id").alias("position"), F.lit("only").alias("list")
    )
    queries_df = make_df(
        spark, [(n, "only") for n in (0, 7, 99, 100)], "skips INT, list STRING"
    )
    result_df = top_k_allowed(
        queries_df,
        ranking_df,
        "skips",
        ["list"],
        lambda candidates_df: candidates_df.where("position > skips"),
        k=2,
    )
    expected = [(0, 1), (0, 2), (7, 8), (7, 9), (99, 100)]
    assert sorted(result_df.select("skips", "position").collect()) == expected


def test_cleaning_uses_no_shuffle_or_python_udf(spark, capsys):
    plan = get_query_plan(
        lists.credit_years_and_titles(spark, get_sample_dir("sf0.001")), capsys
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    plan = get_query_plan(network.title_casts(spark, get_sample_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(person_id), IsNotNull(title)]" in plan
    assert "ReadSchema: struct<credit_id:bigint,person_id:bigint,title:string>" in plan


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-4, 9), min_size=1, max_size=7), min_size=4, max_size=12
    )
)
def test_home_groups_bridges_and_repeated_links_match_edge_list(spark, casts):
    rows = [(person, str(title)) for title, cast in enumerate(casts) for person in cast]
    graph = build_graph(make_df(spark, rows, CAST_SCHEMA))
    edge_list = sorted(list_links(graph.rows).collect())
    links = Links(graph)
    group_by_person = dict(links.homes.rows.collect())
    intra_group_edges = [
        (a, b)
        for a, b in combinations(sorted(group_by_person), 2)
        if group_by_person[a] == group_by_person[b]
    ]
    inter_group_edges = (
        links.homes.bridges().where("src < dst").select("src", "dst").collect()
    )
    assert sorted(intra_group_edges + inter_group_edges) == [
        (a, b) for a, b, _ in edge_list
    ]
    assert sorted(links.repeats.collect()) == [
        edge for edge in edge_list if edge.shared_titles > 1
    ]
