"""End-to-end tests for the batch jobs on a small synthetic dataset."""

import gzip
import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest

from castgraph import cli
from castgraph.defaults import ORIGIN_NAME
from castgraph.jobs import lists, preparation
from castgraph.jobs.editions import MonthlyReports
from castgraph.jobs.maintenance import ListStore
from castgraph.jobs.reports import export_credit_lists
from castgraph.jobs.resumable import ResumableSearch
from castgraph.operators.cleaning import CleaningRules
from castgraph.operators.identity import UnknownOriginError
from castgraph.plans import distances, steps
from castgraph.sources.list_files import scan_records
from castgraph.sources.store import current_folder, read_stored
from castgraph.sources.tables import SCHEMAS, read_table
from tests.brute_force import catalogue
from tests.running import parametrize_query
from tests.samples import START, write_edge_case_tables, make_df, write_tables

SEED = "Seed, Sam"
ACTORS = {
    SEED: 'One (2011); Encore (2012); "Show" (2012); Old (2010); New (2017)',
    "Baker, Bo": "One (2011)",
    "Cole, Cy": "Two (2012); Three (2013)",
    "Egan, Ed": "Four (2014); Five (2015)",
    "Gray, Gus": "Six (2016); Seven (2016)",
    "Irwin, Ian": "Seven (2016)",
    "Jones, Jo": "Island (2014)",
    "Lone, Lee": "Solo (2015); Solo (2015)",
    "Nash, Ned": "Old (2010); New (2017)",
}
ACTRESSES = {
    "Ames, Ann": "One (2011); Encore (2012); Two (2012)",
    "Diaz, Di": "Three (2013); Four (2014)",
    "Ford, Fay": "Five (2015); Six (2016)",
    "Hålé, Hana": "Six (2016)",
    "Kent, Kay": "Island (2014)",
    "Moss, Mia": '"Show" (2012)',
}
EXPECTED_REPORT = """\
Linked people: 12, of whom 7 actors (58.33%) and 5 actresses (41.67%)
Titles: 10
At distance 1: 1 actors (14.29%) and 1 actresses (20.00%)
At distance 2: 1 actors (14.29%) and 0 actresses (0.00%)
At distance 3: 0 actors (0.00%) and 1 actresses (20.00%)
At distance 4: 1 actors (14.29%) and 0 actresses (0.00%)
At distance 5: 0 actors (0.00%) and 1 actresses (20.00%)
At distance 6: 1 actors (14.29%) and 1 actresses (20.00%)
Within 6 links: 8 people, ratio 0.6667
Within 6 links: 4 actors, ratio 0.5714
Within 6 links: 4 actresses, ratio 0.8000
The actors at distance 6:
1. Gray, Gus
The actresses at distance 6:
1. Hålé, Hana
"""


def make_record(name, titles):
    return (
        name
        + "\t"
        + "\n\t\t\t".join(f"{title}  [Role]" for title in titles.split("; "))
    )


def write_list(path, filmographies):
    path.write_text(
        "\n\n".join(make_record(*entry) for entry in filmographies.items()),
        encoding="utf-8",
    )
    return str(path)


def read_report(spark, output):
    parts = sorted(Path(current_folder(spark, output)).glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts)


@pytest.fixture
def files(tmp_path):
    return write_list(tmp_path / "m.list", ACTORS), write_list(
        tmp_path / "f.list", ACTRESSES
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_report_overwrites_previous_output(spark, files, output, tmp_path, capsys):
    empty_list_path = write_list(tmp_path / "empty.list", {})
    lists.run_distance_report(
        spark, files[0], empty_list_path, "Lone, Lee", output, max_hops=1
    )
    assert read_report(spark, output).splitlines() == [
        "Linked people: 4, of whom 4 actors (100.00%) and 0 actresses (0.00%)",
        "Titles: 10",
        "At distance 1: 0 actors (0.00%) and 0 actresses (n/a)",
        "Within 1 links: 0 people, ratio 0.0000",
        "Within 1 links: 0 actors, ratio 0.0000",
        "Within 1 links: 0 actresses, ratio n/a",
        "The actors at distance 1:",
        "The actresses at distance 1:",
    ]
    cli.main(["report", *files, output, "--origin", SEED])
    assert capsys.readouterr().out.strip() == current_folder(spark, output)
    assert read_report(spark, output) == EXPECTED_REPORT


@pytest.mark.parametrize("origin", ["Nobody", "Nash, Ned"])
def test_origin_without_valid_credits_fails_before_writing(
    spark, files, output, origin
):
    with pytest.raises(UnknownOriginError):
        lists.run_distance_report(spark, *files, origin, output)
    with pytest.raises(UnknownOriginError):
        lists.write_distances(spark, *files, output, origin_name=origin)
    assert not Path(output).exists()


def test_higher_max_hops_extends_search_within_origin_component(spark, files, output):
    lists.write_distances(spark, *files, output, origin_name=SEED, max_hops=12)
    actual = {row.name[0]: row.distance for row in read_stored(spark, output).collect()}
    assert actual == dict(
        zip("SBACDEFGHIJK", [0, 1, 1, 2, 3, 4, 5, 6, 6, 7, None, None])
    )


def test_ingesting_different_year_range_overwrites_table(spark, files, output):
    assert lists.ingest_credit_lists(spark, *files, output).count() == 21
    lists.ingest_credit_lists(spark, *files, output, rules=CleaningRules(2017, 2018))
    assert sorted(read_stored(spark, output).collect()) == [
        (1, "Nash, Ned", "New (2017)", 1),
        (1, SEED, "New (2017)", 1),
    ]


def test_graph_is_stored_as_three_tables(spark, files, output):
    graph = lists.build_collaboration_graph(spark, *files, output)
    row_counts = {
        name: read_stored(spark, output, name).count() for name in graph._fields
    }
    assert row_counts == {"people": 13, "appearances": 21, "edges": 24}
    assert sorted(graph.named_edges().where("shared_titles > 1").collect()) == [
        (1, SEED, 2, "Ames, Ann", 2),
        (2, "Ames, Ann", 1, SEED, 2),
    ]


def test_store_refresh_is_idempotent(spark, files, output):
    store = ListStore(spark, output, SEED, max_hops=2)
    store.load(make_records_df(spark))
    store.measure()
    changes = [
        (1, 1, "delete", SEED, START, START),
        (2, 1, "erase", "Baker, Bo", START, START),
    ]
    updates_df = make_df(spark, changes * 2, SCHEMAS["record_updates"])

    assert sorted(store.refresh(updates_df).collect()) == [
        (1, "Baker, Bo", 1, None),
        (1, SEED, 0, None),
    ]
    records = sorted(store.table("records").collect())
    assert store.refresh(updates_df).collect() == []
    assert sorted(store.table("records").collect()) == records
    rejected_df = store.table("rejected_updates").select("update_id", "reason")
    assert rejected_df.collect() == [(2, "unknown_kind")]


def make_records_df(spark):
    rows = [
        (1, record_no, make_record(*entry))
        for record_no, entry in enumerate(ACTORS.items())
    ]
    return make_df(spark, rows, "cohort INT, record_no BIGINT, record_text STRING")


def test_merge_is_independent_of_batching_and_order(spark, tmp_path):
    later = START + timedelta(days=1)
    older = [
        (1, 1, "put", "Baker, Bo\tOld", START, later),
        (2, 1, "put", "New\tOld", START, later),
    ]
    newer = [
        (3, 1, "delete", "Baker, Bo", later, later),
        (4, 1, "put", "New\tNew", later, later),
    ]
    results = []
    for index, batches in enumerate([[older + newer], [older, newer], [newer, older]]):
        store = ListStore(spark, str(tmp_path / str(index)))
        store.load(make_records_df(spark))
        for batch in batches:
            store.merge(make_df(spark, batch, SCHEMAS["record_updates"]))
        results.append(sorted(store.table("records").collect()))
    assert results[0] == results[1] == results[2]
    changed = [
        row.record_text for row in results[0] if row.name in ("New", "Baker, Bo")
    ]
    assert changed == ["New\tNew"]


def list_snapshot_parts(spark, path):
    return sorted(Path(current_folder(spark, str(path))).glob("part-*"))


def read_snapshot_text(spark, path):
    return "".join(
        part.read_text(encoding="utf-8") for part in list_snapshot_parts(spark, path)
    )


def test_monthly_reports_are_not_rewritten_by_later_runs(spark, tmp_path):
    def make_update(update_id, kind, text, issued_day, *received_parts):
        issued_at = datetime(2019, 1, issued_day, tzinfo=UTC)
        return (
            update_id,
            2,
            kind,
            text,
            issued_at,
            datetime(2019, *received_parts, tzinfo=UTC),
        )

    feed = [
        make_update(1, "put", "Ann\tA (2012) [x]\n\tB (2012)", 9, 1, 31, 23),
        make_update(2, "put", "Ann\tStale (2012)", 1, 2, 1, 0),
        make_update(3, "delete", "Seed", 20, 3, 5, 0),
        make_update(4, "put", "Seed\tB (2012)", 21, 3, 6, 0),
    ]
    records = [(2, 1, "Seed\tA (2012)"), (1, 2, "Bo\tB (2012)")]

    def publish(updates):
        return MonthlyReports(spark, str(tmp_path), "Seed").publish(
            make_df(spark, records, "cohort INT, record_no BIGINT, record_text STRING"),
            make_df(spark, updates, SCHEMAS["record_updates"]),
        )

    def get_january_file_stats():
        return {
            part: part.stat()
            for part in list_snapshot_parts(spark, tmp_path / "report-2019-01")
        }

    assert publish([]).collect() == []
    with pytest.raises(UnknownOriginError):
        publish(feed[:3])
    latest = (tmp_path / "actors.txt").read_text(encoding="utf-8")
    assert latest == read_snapshot_text(spark, tmp_path / "report-2019-02")
    january_stats = get_january_file_stats()
    metrics = publish(feed).collect()
    assert len(metrics) == 3 * 2 * 6
    assert sorted(row for row in metrics if row.n) == [
        (date(2019, month, 1), cohort, distance, 1, linked_count, 100 / linked_count)
        for month, distance_to_bo in ((1, 2), (2, 2), (3, 1))
        for cohort, distance, linked_count in ((1, distance_to_bo, 1), (2, 1, 2))
    ]
    assert january_stats and get_january_file_stats() == january_stats
    latest = (tmp_path / "actors.txt").read_text(encoding="utf-8")
    assert latest == read_snapshot_text(spark, tmp_path / "report-2019-03")
    assert "At distance 1: 1 actors (100.00%) and 1 actresses (50.00%)" in latest


def test_publish_concatenates_only_latest_report(spark, tmp_path):
    timestamps = [datetime(2019, month, 1, tzinfo=UTC) for month in (11, 12)]
    feed = [
        (n, 2, "put", f"Ann {n}\tA (2012)", ts, ts) for n, ts in enumerate(timestamps)
    ]
    records = [(2, 1, "Seed\tA (2012)")]

    def publish():
        MonthlyReports(spark, str(tmp_path), "Seed").publish(
            make_df(spark, records, "cohort INT, record_no BIGINT, record_text STRING"),
            make_df(spark, feed, SCHEMAS["record_updates"]),
        )

    with mock.patch("castgraph.jobs.editions._concatenate") as mock_concatenate:
        publish()
    assert mock_concatenate.call_count == 1
    # The mocked run wrote no actors.txt, which simulates an interruption at the final step.
    publish()
    latest = (tmp_path / "actors.txt").read_text(encoding="utf-8")
    assert latest == read_snapshot_text(spark, tmp_path / "report-2019-12")
    assert latest != read_snapshot_text(spark, tmp_path / "report-2019-11")


def test_prepared_downloads_round_trip(spark, tmp_path, output):
    folder = tmp_path / "downloads" / "cohort=1"
    folder.mkdir(parents=True)
    (folder / "a.list").write_bytes(
        b"HEADER\r\n\r\n\r\nRen\xe9\tA (2012)\r\n\tB (????)\r\n"
    )
    compressed = gzip.compress(
        "René\tA (2012)\n\tB (????)\n\n\ufeffBo\tA (2012)\n\n\n".encode()
    )
    (folder / "b.list.gz").write_bytes(compressed)
    records_df = preparation.prepare_downloaded_lists(spark, str(folder.parent), output)
    texts = ["René\tA (2012)\n\tB (????)", "\ufeffBo\tA (2012)"]
    assert sorted(records_df.collect()) == [
        (1, texts[0], 2, "a.list"),
        (1, texts[1], 1, "b.list.gz"),
    ]
    reloaded_rows = scan_records(
        spark, f"{current_folder(spark, output)}/lists"
    ).collect()
    assert sorted(row.record_text for row in reloaded_rows) == texts
    assert [row[-1] for row in read_stored(spark, output, "quarantine").collect()] == [
        "HEADER"
    ]


def test_curation_stores_titles_and_quarantines_invalid_credits_with_reasons(
    spark, output
):
    valid_credits = [(1, 1, "A  b", 2001), (2, 1, "a b", 2002), (3, 1, "a b", 2002)]
    invalid_credits = [(4, 1, None), (5, None, "a b"), (6, 9, "a b")]
    appearances_df = make_df(
        spark, valid_credits + invalid_credits * 2, SCHEMAS["appearances"]
    )
    people_df = make_df(spark, [(1, "A", 2)], SCHEMAS["people"])
    preparation.curate_catalogue(appearances_df, people_df, output)
    assert read_stored(spark, output, "titles").collect() == [("a b", 2002, 1, 3)]
    reasons_df = read_stored(spark, output, "quarantine").select("credit_id", "reason")
    assert sorted(reasons_df.collect()) == [
        (4, "no_title"),
        (5, "no_person"),
        (6, "unknown_person"),
    ]


def test_search_resumes_after_last_completed_hop(spark, output):
    path_rows = [
        (person + offset, f"Film {person}") for person in range(6) for offset in (0, 1)
    ]
    appearances_df = make_df(spark, path_rows, "person_id BIGINT, title STRING")
    people_df = make_df(spark, [(n, f"P{n}", 1) for n in range(7)], SCHEMAS["people"])
    ResumableSearch(appearances_df, people_df, output, "P0").advance(3)
    *completed_dirs, last_dir, manifest = sorted(Path(output, "levels").glob("[!.]*"))
    (last_dir / "_SUCCESS").unlink()
    manifest.write_text(manifest.read_text().replace(f"{last_dir.name}\n", ""))

    resumed = ResumableSearch(appearances_df.limit(0), people_df, output, "P0")
    assert resumed.completed_hops() == 2
    distances_df = resumed.finish(4).orderBy("person_id")
    assert [row.distance for row in distances_df.collect()] == [
        0,
        1,
        2,
        3,
        4,
        None,
        None,
    ]
    new_dirs = set(Path(output, "levels").glob("0*")) - {*completed_dirs, last_dir}
    assert sorted(int(folder.name.split("-")[0]) for folder in new_dirs) == [3, 4]
    with pytest.raises(ValueError, match="someone else"):
        ResumableSearch(appearances_df, people_df, output, "P1").advance(6)


def test_exported_lists_round_trip(spark, tmp_path, output):
    data_dir = write_edge_case_tables(tmp_path)
    appearances_df, people_df = (
        read_table(spark, data_dir, name) for name in ("appearances", "people")
    )
    export_credit_lists(appearances_df.where("billing = 1"), people_df, output)
    exported_df = export_credit_lists(appearances_df, people_df, output).select(
        "cohort", "record_text"
    )
    reloaded_df = scan_records(spark, current_folder(spark, output)).select(
        exported_df.columns
    )
    assert sorted(reloaded_df.collect()) == sorted(exported_df.collect())


@parametrize_query(distances.distance_report_lines, "sample", "awkward", "bare")
def test_report_lines_have_expected_counts_and_order(outcome):
    data = catalogue(outcome.data_dir)
    distance = data.distances(data.origin, 6)
    cohorts = [
        [
            p
            for p, row in data.people.items()
            if row["cohort"] == cohort and p in data.links
        ]
        for cohort in (1, 2)
    ]
    counts_by_hop = [
        [sum(distance.get(p) == d for p in cohort) for cohort in cohorts]
        for d in range(1, 7)
    ]
    sizes = [len(cohort) for cohort in cohorts]
    reached = [sum(counts) for counts in zip(*counts_by_hop)]
    expected = [[sum(sizes), *sizes], [len(data.casts)], *counts_by_hop]
    expected += [[n] for n in (sum(reached), *reached)]
    expected_name_lines = []
    for cohort in cohorts:
        names = sorted(
            data.people[p]["person_name"] for p in cohort if distance.get(p) == 6
        )
        expected += [[], *([n] for n in range(1, len(names) + 1))]
        expected_name_lines += [f"{n}. {name}" for n, name in enumerate(names, 1)]

    rows = sorted(outcome.rows)
    assert [row[:2] for row in rows] == list(enumerate(expected, 1))
    assert [line for _, counts, line in rows[11:] if counts] == expected_name_lines
    assert all(
        str(n) in re.findall(r"\d+", line) for _, counts, line in rows for n in counts
    )


@parametrize_query(steps.write_report, "awkward")
def test_written_report_sorts_names_by_code_point(outcome):
    name_lines = sorted(line for (line,) in outcome.rows if line[0].isdigit())
    assert name_lines == ["1. Link 5", "1. \uffff", "2. \U0001d49c"]


def test_cli_writes_query_result(spark, tmp_path, output):
    cli.main(
        [
            "query",
            "repeated_names",
            write_edge_case_tables(tmp_path),
            "--output",
            output,
        ]
    )
    names = sorted(row.name for row in read_stored(spark, output).collect())
    assert names == ["Both", "Link 0", ORIGIN_NAME]


def test_cli_computes_distances_from_custom_origin(spark, tmp_path, output):
    people = [(1, "Ann", 2), (2, "Bo", 1)]
    data_dir = write_tables(
        tmp_path, people=people, appearances=[(1, 1, "A"), (2, 2, "A")]
    )
    cli.main(["query", "reach_status", data_dir, "--output", output, "--origin", "Bo"])
    assert sorted(read_stored(spark, output).collect()) == [
        (1, 1, "within_six"),
        (2, 0, "origin"),
    ]
