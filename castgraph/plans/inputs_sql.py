"""DuckDB common table expressions (CTEs) shared by the reference queries.

The SQL implements each definition naively, including all-pairs joins. It is intended for
validating results on small datasets and shares no logic with the Spark code.
"""

ORIGIN = "'Quorvane, Teldric (I)'"

RECORDS = """
records AS (
    SELECT 1 AS cohort, record_no, record_text FROM actor_records
    UNION ALL
    SELECT 2, record_no, record_text FROM actress_records
)"""

# Requires a preceding `records` CTE.
CREDITS = r"""
fields AS (
    SELECT *, split_part(record_text, chr(9), 1) AS name,
           string_split(record_text, chr(9))[2:] AS fields
    FROM records
),
profiles AS (SELECT *, [field FOR field IN fields IF field <> ''] AS credits FROM fields),
credit_rows AS (
    SELECT cohort, record_no, name, unnest(credits) AS credit,
           generate_subscripts(credits, 1)::INT AS credit_no
    FROM profiles
),
parsed AS (
    SELECT *, regexp_matches(credit, '^[\x00-\x20]*"') AS is_series,
           try_cast(regexp_extract(credit, '(?:^| )\(([0-9]{4})[^ ]*\)(?: |\z)', 1) AS INT) AS year,
           regexp_extract(credit, '^(?s:.*?)\([^\n\r\x{85}\x{2028}\x{2029}]*?\)') AS title
    FROM credit_rows
),
kept AS (SELECT * FROM parsed WHERE NOT is_series AND year BETWEEN 2011 AND 2016)"""

# Requires a preceding `members` CTE of distinct (person, title) pairs.
LINKS = """
links AS (
    SELECT a.person_id AS src, b.person_id AS dst, count(*) AS shared_titles
    FROM members a JOIN members b ON a.title = b.title AND a.person_id <> b.person_id
    GROUP BY ALL
),
degrees AS (SELECT src AS person_id, count(*) AS degree FROM links GROUP BY ALL)"""

# Requires the LINKS CTEs and a preceding `origin` CTE.
DISTANCES = """
walks(person_id, distance) AS (
    SELECT person_id, 0 FROM origin
    UNION
    SELECT dst, distance + 1 FROM walks JOIN links ON src = person_id WHERE distance < 6
),
reached AS (SELECT person_id, min(distance) AS distance FROM walks GROUP BY ALL),
distances AS (SELECT person_id, distance FROM degrees LEFT JOIN reached USING (person_id))"""

# Requires a preceding `kept` CTE of cleaned credits.
LIST_GRAPH = f"""
ids AS (
    SELECT cohort, name, row_number() OVER (ORDER BY cohort, name) - 1 AS person_id
    FROM (SELECT DISTINCT cohort, name FROM kept)
),
members AS (SELECT DISTINCT person_id, title FROM kept JOIN ids USING (cohort, name)),
{LINKS},
origin AS (SELECT min(person_id) AS person_id FROM ids WHERE name = {ORIGIN}),
{DISTANCES},
labelled AS (
    SELECT person_id, name AS person_name, cohort, distance
    FROM distances JOIN ids USING (person_id)
)"""

_AXES = """
cohorts(cohort) AS (VALUES (1), (2)),
hops AS (SELECT unnest(range(1, 7))::INT AS distance)"""

WITH_LISTS = f"WITH RECURSIVE {_AXES}, {RECORDS}, {CREDITS}, {LIST_GRAPH}"

WITH_CATALOGUE = f"""
WITH RECURSIVE {_AXES},
usable AS (SELECT DISTINCT * FROM appearances WHERE person_id IS NOT NULL AND title IS NOT NULL),
members AS (SELECT person_id, title, count(*) AS credits FROM usable GROUP BY ALL),
works AS (
    SELECT title, count(DISTINCT person_id) AS cast_size, min(release_year) AS year
    FROM usable GROUP BY ALL
),
dated AS (SELECT person_id, title, year FROM members JOIN works USING (title) WHERE year NOTNULL),
{LINKS},
origin AS (SELECT min(person_id) AS person_id FROM people WHERE person_name = {ORIGIN}),
{DISTANCES},
labelled AS (SELECT * FROM people JOIN distances USING (person_id)),
anchor_ids AS (SELECT DISTINCT person_id AS anchor_id FROM anchors),
unlimited(source_id, person_id, distance) USING KEY (source_id, person_id) AS (
    SELECT anchor_id, anchor_id, 0 FROM (FROM anchor_ids UNION FROM origin)
    UNION ALL
    SELECT DISTINCT f.source_id, dst, f.distance + 1
    FROM unlimited f JOIN links ON src = f.person_id
    ANTI JOIN recurring.unlimited seen ON seen.source_id = f.source_id AND seen.person_id = dst
),
from_anchors AS (
    SELECT anchor_id, person_id, distance FROM unlimited JOIN anchor_ids ON anchor_id = source_id
),
directory AS (
    SELECT person_name, min(person_id) AS person_id, count(*) AS matches FROM people GROUP BY ALL
),
resolved AS (
    SELECT request_id, a.person_id AS from_id, coalesce(a.matches, 0) AS from_matches,
           b.person_id AS to_id, coalesce(b.matches, 0) AS to_matches
    FROM distance_requests
    LEFT JOIN directory a ON a.person_name = from_name
    LEFT JOIN directory b ON b.person_name = to_name
)"""

LATEST_UPDATES = """
latest AS (
    SELECT *, split_part(record_text, chr(9), 1) AS name
    FROM record_updates WHERE change_kind IN ('put', 'delete') AND record_text IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cohort, name ORDER BY issued_at DESC, update_id DESC) = 1
)"""
