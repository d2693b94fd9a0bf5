"""Streaming job tests on synthetic feeds, covering late data, redelivery, restarts and crashes."""

from datetime import date, timedelta
from itertools import count
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from castgraph import cli
from castgraph.operators.graph import build_graph
from castgraph.sources.store import read_stored
from castgraph.sources.tables import SCHEMAS
from castgraph.streaming.credits import CastSizes, DailyActivity, UniqueCredits
from castgraph.streaming.graph import Components, Distances, FirstCollaborations
from castgraph.streaming.lists import ListIngest, RecordUpdates
from castgraph.streaming.requests import RequestResponder
from tests.running import staged_counts
from tests.samples import (
    START,
    make_arrow_table,
    make_df,
    write_sparse_tables,
    write_tables,
)

PEOPLE = [(1, "Ann", 2), (2, "Bo", 1), (3, "Cy", 1), (4, "Di", 2)]


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def credit(credit_id, person_id, title, hours=0, delay=0):
    entered_at = None if hours is None else hours_after_start(hours)
    return (
        credit_id,
        person_id,
        title,
        None,
        None,
        None,
        None,
        entered_at,
        hours_after_start((hours or 0) + delay),
    )


def make_credits(**casts):
    """Return one credit row per cast member of each title."""
    return [
        credit(hash((title, p)), p, title)
        for title, cast in casts.items()
        for p in cast
    ]


def collect_sorted_rows(df):
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes an input file, restarts the job and returns its result.

    If ``crash`` is set, the first attempt at the batch fails after its tables have been written.
    """
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_batch(job, rows, crash=False):
        table = make_arrow_table(rows, SCHEMAS[job.feed_table])
        pq.write_table(table, input_dir / f"{next(file_ids)}.parquet")
        if crash:
            crash_after_storing(job, job.watch(str(input_dir)))
        job.catch_up(job.watch(str(input_dir)))
        return collect_sorted_rows(job.result())

    return run_batch


def crash_after_storing(job, stream_df):
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("lost on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "store", store_and_fail)
        with pytest.raises(StreamingQueryException, match="lost on purpose"):
            job.catch_up(stream_df)


def test_filmographies_merge_across_files(spark, tmp_path, path):
    input_dir = tmp_path / "lists"
    for name in ("actors", "actresses"):
        (input_dir / name).mkdir(parents=True)
        (input_dir / name / "1.list").write_text('Al\tB (2012)\n\nEd\t"Show" (2012)')
    cli.main(["stream", "list-ingest", str(input_dir), path])
    (input_dir / "actors" / "2.list").write_text(
        "Al\tB (2012) <1>\n\t\tA (2013)\n\n\t\n\n"
    )
    job = ListIngest(spark, path)
    crash_after_storing(job, job.watch(str(input_dir)))
    job.catch_up(job.watch(str(input_dir)))
    assert collect_sorted_rows(job.result()) == [
        (1, "Al", ["A (2013)", "B (2012)"], 3),
        (2, "Al", ["B (2012)"], 1),
    ]


def test_late_update_does_not_overwrite_newer_or_restore_deleted_records(
    spark, path, deliver
):
    job = RecordUpdates(spark, path)
    first_batch = [
        (5, 1, "delete", "Al", hours_after_start(2), hours_after_start(2)),
        (6, 1, "put", "Bo\tNew", hours_after_start(2), hours_after_start(2)),
        (7, 1, "PUT", "Bo\tShouted", hours_after_start(3), hours_after_start(3)),
    ]
    late_batch = [
        (1, 1, "put", "Al\tOld", hours_after_start(1), hours_after_start(9)),
        (2, 1, "put", "Bo\tOld", hours_after_start(2), hours_after_start(9)),
    ]
    expected = [
        (1, "Al", 5, hours_after_start(2), True, None),
        (1, "Bo", 6, hours_after_start(2), False, "Bo\tNew"),
    ]
    assert deliver(job, first_batch) == expected
    assert deliver(job, late_batch + first_batch[2:], crash=True) == expected
    assert collect_sorted_rows(job.rejected.read()) == [
        (*first_batch[2], "unknown_kind")
    ]


def test_credits_are_written_exactly_once(spark, path, deliver):
    job = UniqueCredits(spark, path, make_df(spark, PEOPLE, SCHEMAS["people"]))
    first_batch = [credit(1, 1, "A"), credit(1, 1, "A"), credit(2, None, "A")]
    second_batch = [credit(3, 1, "A", hours=None), credit(4, 99, "B")]
    deliver(job, first_batch)
    deliver(job, first_batch + second_batch, crash=True)
    assert deliver(job, second_batch) == [
        (1, 1, "A", hours_after_start(0), "Ann", 2),
        (3, 1, "A", None, "Ann", 2),
        (4, 99, "B", hours_after_start(0), None, None),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [first_batch[2]]


def test_late_credits_update_counts_for_their_event_date(spark, path, deliver):
    job = DailyActivity(spark, path)
    first_batch = [
        credit(1, 1, "A", delay=1),
        credit(2, 1, "A", hours=2),
        credit(3, 1, "A", hours=None),
    ]
    assert deliver(job, first_batch) == [
        (date(2019, 3, 1), 1, 1, 0),
        (date(2019, 3, 2), 1, 1, 0),
    ]
    late_batch = [
        credit(4, None, None, delay=500),
        credit(5, 2, "A", delay=2),
        credit(6, 2, "B"),
    ]
    expected = [(date(2019, 3, 1), 4, 2, 2), (date(2019, 3, 2), 1, 1, 0)]
    assert deliver(job, first_batch + late_batch, crash=True) == expected
    assert deliver(job, late_batch) == expected


def test_repeat_appearance_increases_credit_count_but_not_cast_size(
    spark, path, deliver
):
    job = CastSizes(spark, path)
    first_batch = [
        credit(1, 1, "A", hours=5),
        credit(2, 1, "B", hours=None),
        credit(3, None, "C"),
    ]
    deliver(job, first_batch, crash=True)
    second_batch = [credit(4, 1, "A"), credit(5, 2, "A")]
    assert deliver(job, first_batch[:1] + second_batch) == [
        ("A", 2, 3, hours_after_start(5)),
        ("B", 1, 1, None),
    ]


def test_late_credit_backdates_first_collaboration(spark, path, deliver):
    job = FirstCollaborations(spark, path)
    first_batch = [credit(1, 1, "B", 1), credit(2, 2, "B", 8), credit(3, 3, "B", None)]
    assert deliver(job, [*first_batch, credit(4, 2, "A", 3)]) == [
        (1, 2, hours_after_start(8), "B")
    ]
    late_batch = [
        credit(5, 2, "B", 3),
        credit(6, 1, "A", 2),
        credit(7, 3, "B", 9),
        credit(8, 1, "B", 7),
    ]
    expected = [
        (1, 2, hours_after_start(3), "A"),
        (1, 3, hours_after_start(9), "B"),
        (2, 3, hours_after_start(9), "B"),
    ]
    assert deliver(job, late_batch, crash=True) == expected


def test_shorter_path_brings_existing_people_within_max_hops(
    shuffling_spark, path, deliver
):
    job = Distances(shuffling_spark, path, origin=1, max_hops=3)
    assert collect_sorted_rows(job.result()) == [(1, 0)]
    chain_credits = make_credits(
        A=[1, 2], B=[2, 3], C=[3, 4], D=[4, 5], E=[5, 6], F=[6, 7]
    )
    assert deliver(job, chain_credits) == [(1, 0), (2, 1), (3, 2), (4, 3)]
    expected = [(1, 0), (2, 1), (3, 1), (4, 1), (5, 2), (6, 3), (8, 2)]
    assert deliver(job, make_credits(C=[1], B=[3, 8]), crash=True) == expected


def test_small_batch_stages_rows_only_for_changed_distances(spark, path, deliver):
    job = Distances(spark, path, origin=0)
    deliver(job, make_credits(Crowd=range(3000), Island=[5000, 5001]))
    with staged_counts() as counts:
        distances = dict(deliver(job, make_credits(Crowd=[4000, 5000])))
    assert (len(distances), distances[4000], distances[5000], distances[5001]) == (
        3003,
        1,
        1,
        2,
    )
    assert sum(counts) < 20


def test_merged_components_are_labelled_with_min_person_id(spark, path, deliver):
    job = Components(spark, path)
    first_batch = make_credits(A=[5, 6], B=[7, 8], C=[9], D=[8])
    assert deliver(job, first_batch) == [(5, 2, 1), (7, 2, 2), (9, 1, 1)]
    assert deliver(job, make_credits(A=[2], D=[2], E=[3]), crash=True) == [
        (2, 5, 3),
        (3, 1, 1),
        (9, 1, 1),
    ]
    assert dict(collect_sorted_rows(job.people.read())) == {
        2: 2,
        3: 3,
        5: 2,
        6: 2,
        7: 2,
        8: 2,
        9: 9,
    }


def test_crash_between_table_writes_loses_no_data(spark, path, deliver, monkeypatch):
    job = FirstCollaborations(spark, path)
    with monkeypatch.context() as patch:
        patch.setattr(job.edges, "write", Mock(side_effect=OSError("lost on purpose")))
        with pytest.raises(StreamingQueryException, match="lost on purpose"):
            deliver(job, make_credits(A=[1, 2]))
    assert (job.entries.last_batch(), job.edges.last_batch()) == (0, -1)
    assert deliver(job, make_credits(B=[3])) == [(1, 2, hours_after_start(0), "A")]


def test_anchor_requests_are_answered_and_others_deferred(spark, path, deliver):
    job = RequestResponder(spark, path)
    graph = build_graph(
        make_df(spark, make_credits(A=[1, 2], B=[2, 3]), SCHEMAS["appearances"])
    )
    anchors_df = make_df(spark, [(1,), (1,), (4,)], SCHEMAS["anchors"])
    job.prepare(graph, make_df(spark, PEOPLE, SCHEMAS["people"]), anchors_df)
    deliver(job, [(1, "Ann", "Cy"), (2, "Bo", "Ann"), (3, "Di", "Di")])
    assert deliver(
        job, [(4, "Ann", "Di"), (5, "Bo", "Bo"), (6, "Ann", None)], crash=True
    ) == [
        (1, "found", 2),
        (2, "found", 1),
        (3, "found", 0),
        (4, "not_within_six", None),
        (5, "deferred", None),
        (6, "unknown_name", None),
    ]


def test_running_stream_processes_one_file_per_micro_batch(spark, tmp_path, path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for person_id in (1, 2):
        table = make_arrow_table(
            [credit(person_id, person_id, "A")], SCHEMAS["appearances"]
        )
        pq.write_table(table, input_dir / f"{person_id}.parquet")
    job = CastSizes(spark, path)
    query = job.start(
        job.watch(str(input_dir), files_per_batch=1), every="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    assert job.titles.last_batch() == 1
    assert collect_sorted_rows(job.result()) == [("A", 2, 2, hours_after_start(0))]


@pytest.mark.parametrize(
    ("name", "table", "rows"),
    [
        ("unique-credits", "credits", 15),
        ("distances", "distances", 1),
        ("request-answers", "answers", 2),
    ],
)
def test_cli_passes_catalogue_tables_to_streaming_jobs(
    spark, tmp_path, path, name, table, rows
):
    tables_dir = write_sparse_tables(tmp_path)
    feed_table = "distance_requests" if name == "request-answers" else "appearances"
    cli.main(
        ["stream", name, f"{tables_dir}/{feed_table}*", path, "--tables", tables_dir]
    )
    assert read_stored(spark, f"{path}/{table}").count() == rows


def test_cli_streams_distances_from_custom_origin(spark, tmp_path, path):
    tables_dir = write_tables(
        tmp_path, people=PEOPLE, appearances=make_credits(A=[1, 2], B=[2, 3])
    )
    input_glob = f"{tables_dir}/appearances*"
    cli.main(
        [
            "stream",
            "distances",
            input_glob,
            path,
            "--tables",
            tables_dir,
            "--origin",
            "Cy",
        ]
    )
    assert collect_sorted_rows(read_stored(spark, f"{path}/distances")) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]
