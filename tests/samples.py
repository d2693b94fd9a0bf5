"""Test dataset builders. All people, titles and malformed records here are synthetic."""

import gzip
import os
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from castgraph.defaults import ORIGIN_NAME
from castgraph.operators.joins import BLOCK_SIZE
from castgraph.sources.tables import SCHEMAS

ORIGIN_ID = 7
START = datetime(2019, 3, 1, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}


def get_sample_dir(scale: str) -> str:
    """Return the directory of the generated dataset for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"Set TEST_DATA_DIR to the folder that holds {scale}.")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table with a schema like ``"a INT, b STRING"``. Pad short rows with nulls."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_minimal_tables(data_dir: Path) -> str:
    """Write a dataset with the origin and one request about them, but no appearances or edges."""
    return write_tables(
        data_dir,
        actor_records=[(1, f"{ORIGIN_NAME}\tAlone (2012)")],
        people=[(ORIGIN_ID, ORIGIN_NAME, 1)],
        anchors=[(ORIGIN_ID,)],
        distance_requests=[(1, ORIGIN_NAME, ORIGIN_NAME, START)],
    )


def write_sparse_tables(data_dir: Path) -> str:
    """Write a dataset with a few undated titles, no anchors and an isolated origin."""
    casts = [[ORIGIN_ID], [1, 2], [2, 3], [3, 4], [3, 4], [5, 6, 8], [5], [9], [9]]
    credits = [
        (person, f"Title {n}") for n, cast in enumerate(casts) for person in cast
    ]
    return write_tables(
        data_dir,
        actress_records=[
            (1, f"{ORIGIN_NAME}\tA (2012)"),
            (2, "X\tB (2012)"),
            (3, "Y\tB (2012)"),
        ],
        appearances=[
            (n, *credit, *[None] * 5, START) for n, credit in enumerate(credits)
        ],
        people=[(ORIGIN_ID, ORIGIN_NAME, 2), (1, "One", 2), (4, "Four", 2)],
        distance_requests=[(1, "One", "Four", START), (2, "One", ORIGIN_NAME, START)],
    )


def write_edge_case_tables(data_dir: Path) -> str:
    """Write a small dataset of edge cases.

    Covers hot keys, long paths, disconnected components, nulls, duplicates and unusual text.
    """
    rng = random.Random(11)
    casts = _make_edge_case_casts(rng)
    person_ids = sorted({person for cast in casts.values() for person in cast})
    people = _make_edge_case_people(person_ids, rng)
    names = [name for _, name, _ in people]
    typos = [
        None,
        "",
        " person 3 ",
        "PERSON 21",
        "Persn 12",
        "Perso\u0301n 14",
        "\U0001d49c",
    ]
    name_pairs = [
        *(
            (rng.choice(names), rng.choice(names + [ORIGIN_NAME] * 99))
            for _ in range(200)
        ),
        *((typo, ORIGIN_NAME) for typo in [*typos, "Nobody"]),
        *((name, name) for name in (ORIGIN_NAME, "Uncredited", "Person 30")),
    ]
    actors, actresses = _make_edge_case_records()
    return write_tables(
        data_dir,
        actor_records=enumerate(actors),
        actress_records=enumerate(actresses),
        record_updates=_make_edge_case_updates(),
        list_files=_make_edge_case_files("\n\n".join(actresses)),
        appearances=_make_edge_case_appearances(casts, rng),
        people=people,
        anchors=[(ORIGIN_ID,), (0,), (0,), (305,), (400,), (420,), (999,), (12345,)],
        distance_requests=[
            (request_id, *name_pair, START + timedelta(hours=request_id))
            for request_id, name_pair in enumerate(name_pairs)
        ],
        orders=[(order, None if order == 3 else order // 2) for order in range(40)],
        lineitem=[
            (order, (order + 1) // 2 if order != 30 else None) for order in range(44)
        ]
        * 2,
    )


def _make_edge_case_casts(rng: random.Random) -> dict[str, list[int]]:
    large_cast = range(100, 120 + BLOCK_SIZE)
    actor_pool = range(-5, 110)
    casts = {
        f"Film {n} (2012)": rng.sample(actor_pool, rng.randint(1, 6)) for n in range(70)
    }
    casts |= {f'"Troupe {n}" (2010)': rng.sample(range(1, 10), 5) for n in range(9)}
    # Person 0 is a hot key: a repeat co-star of the whole large cast, with by far the most credits.
    casts |= {
        f"Duet {p} {part}": [0, p]
        for p in [*large_cast, *range(40, 50)]
        for part in "AB"
    }
    casts |= {
        "Crowd": list(large_cast),
        "Smaller crowd": [*range(60, 80), *large_cast[:30]],
    }
    casts |= {f"Chain {p}": [p, p + 1] for p in range(300, 309)} | {
        "Chain start": [3, 300]
    }
    casts |= {"Loop 1": [305, 320], "Loop 2": [320, 321, 322], "Loop 3": [322, 307]}
    casts |= {
        "Island": [400, 401, 402],
        "Island 2": [402, 403],
        "Solo": [420],
        "": [2, 430],
    }
    casts |= {
        "Café": [1, 431],
        "CAFE\u0301": [432],
        " café \t": [433, 431],
        "Tab\there": [5, 6],
    }
    return casts


def _make_edge_case_appearances(
    casts: dict[str, list[int]], rng: random.Random
) -> list[tuple]:
    rows = []
    for title, cast in [*casts.items(), (None, [1, 400]), ("Nobody's", [None])]:
        year = rng.choice([None, *range(2008, 2020)])
        for person in cast + rng.choices(cast, k=len(cast) // 3):
            entered_at = START + timedelta(hours=rng.randrange(100))
            rows.append(
                (
                    len(rows),
                    person,
                    title,
                    year and rng.choice([year, year, year + 1, None]),
                    None,
                    rng.choice([None, "Host", "Line\nbreak", "\uffff", "\U0001d49c"]),
                    rng.choice([None, 1, 2]),
                    rng.choice([entered_at] * 9 + [None]),
                    entered_at + timedelta(hours=rng.choice([0, 1, 2, 300])),
                )
            )
    return rows + rng.sample(rows, 40)


def _make_edge_case_people(person_ids: list[int], rng: random.Random) -> list[tuple]:
    names = {person: f"Person {person}" for person in person_ids if person % 13}
    names |= {
        ORIGIN_ID: ORIGIN_NAME,
        401: ORIGIN_NAME,
        20: "Twin",
        22: "Twin",
        999: "Uncredited",
    }
    names |= {23: "\U0001d49c\U0001d49c", 24: "x", 25: "Tab\tname"}
    return [(person, name, rng.choice([1, 2])) for person, name in names.items()]


def _make_edge_case_records() -> tuple[list[str], list[str]]:
    path_records = [
        f"Link {n}\tStep {n} (2012)  [A]\n\t\t\tStep {n + 1} (2012)" for n in range(8)
    ]
    actors = [
        "THE LIST\n========",
        f'{ORIGIN_NAME}\tStep 0 (2012)  [Lead]  <1>\n\t\t\t"Show" (2012) {{Pilot (#1.1)}}',
        *path_records[::2],
        path_records[0],
        "",
        "\t\t",
        "Name only",
        "\tNameless (2013)",
        "\nLeading\tStep 1 (2012)\n\t\t\tNameless (2013) (VG)\t\t",
        "Padded \tNight (Part One) (2014)  []  <0012> <1234567890>\r\n\t\t\tLost (????) {}",
        'Both\tNight (Part One) (2015) (V) (TV)\n\t\t\t "Pad" (2012)\n\t\t\tGlued(2012)',
        "\uffff\tStep 5 (2012)",
        "\U0001d49c\tStep 5 (2012)",
        "Last\tOpen (one\nline) (2012/II)  [X]\n\t\t\tStep 2 (2012)\n",
    ]
    actresses = [
        *path_records[1::2],
        "Both\tLong (20123)",
        f"{ORIGIN_NAME}\tLong (20123)",
        "René\tOld (2010)",
    ]
    return actors, actresses


def _make_edge_case_updates() -> list[tuple]:
    changes = [
        (1, 1, "put", "Link 2\tStep 0 (2012)  [A]\n\t\t\tStep 3 (2012)", 5),
        (2, 1, "put", "Link 2\tStale (2012)", 1),
        (3, 2, "put", "Link 7\tStep 0 (2012)", 2),
        (4, 2, "delete", "Link 7", 2),
        (5, 1, "delete", "Unknown", 3),
        (6, 1, "PUT", "Link 4\tIgnored (2012)", 9),
        (7, 1, None, "Link 4", 9),
        (8, 2, "put", None, 9),
        (9, 2, "put", "Newcomer\tStep 4 (2012)", 0),
        (10, 1, "delete", "\uffff", 4),
    ]
    rows = [
        (*change, START + timedelta(days=day), START + timedelta(days=10 + change[0]))
        for *change, day in changes
    ]
    return rows + rows[::5]


def _make_edge_case_files(text: str) -> list[tuple]:
    return [
        (1, "a.list", 1, "UTF-8", text.encode() + b"\n"),
        (
            2,
            "b.list.gz",
            2,
            "ISO-8859-1",
            gzip.compress(text.encode("latin-1") + b"\n\n"),
        ),
        (3, "c.list", 2, None, text.encode("latin-1")),
        (4, "a.list", 1, "UTF-8", text.replace("\n", "\r\n").encode()),
        (5, "_empty.list", 1, None, b""),
        (
            7,
            "marks.list",
            1,
            None,
            "\ufeff\ufeffÉ\tA (????)\r\n\r\r\n\r\nEnd (2012)".encode(),
        ),
        (6, "gaps.list", 1, None, b"\n\nA\n\n\nB\n\n\n\nC\n\n\n"),
    ]
