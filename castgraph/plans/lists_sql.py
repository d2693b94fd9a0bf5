"""DuckDB SQL reference implementations of the queries on the raw credit lists."""

from castgraph.plans.inputs_sql import CREDITS, LATEST_UPDATES, LIST_GRAPH, WITH_LISTS

RECORD_PROFILES = f"""{WITH_LISTS}
SELECT cohort, record_no, name,
       list(credit ORDER BY credit_no) FILTER (NOT is_series) AS credits,
       count_if(is_series)::INT AS series_credits
FROM parsed GROUP BY ALL HAVING NOT bool_and(is_series)"""

CREDIT_YEARS_AND_TITLES = f"""{WITH_LISTS}
SELECT cohort, record_no, credit_no, name, year, title FROM parsed"""

CREDIT_DETAILS = WITH_LISTS + r"""
SELECT cohort, record_no, credit_no,
       CASE WHEN is_series THEN 'series'
            ELSE coalesce(regexp_extract_all(credit, '\((TV|V|VG)\)', 1)[1], 'film') END AS medium,
       regexp_extract_all(credit, '(?s)\{(.*?)\}', 1)[1] AS episode,
       regexp_extract_all(credit, '(?s)\[(.*?)\]', 1)[1] AS role_name,
       regexp_extract_all(credit, '<([0-9]{1,9})>', 1)[-1]::INT AS billing
FROM parsed"""

LENIENT_FILMOGRAPHIES = WITH_LISTS + r""",
lenient AS (
    SELECT cohort, name, regexp_extract(
        credit, '(?s)^((?:.*?[[:space:]])??\(([0-9]{4})[^[:space:]]*\))(?:[[:space:]]|\z)',
        ['title', 'year']) AS found
    FROM parsed WHERE NOT is_series
)
SELECT cohort, name, found.title AS title, try_cast(found.year AS INT) AS year, count(*) AS credits
FROM lenient WHERE found.year BETWEEN '2011' AND '2016' GROUP BY ALL"""

TITLE_KEY_COLLISIONS = WITH_LISTS + r""",
named AS (
    SELECT *, regexp_extract(credit, '(?s)^((?:.*? )??\([0-9]{4}[^ ]*\))(?: |\z)', 1)
              || CASE WHEN contains(credit, '(VG)') THEN ' (VG)' ELSE '' END AS work
    FROM kept
)
SELECT title, list_sort(list(DISTINCT work)) AS works, count(DISTINCT (cohort, name)) AS people
FROM named GROUP BY title HAVING count(DISTINCT work) > 1"""

CLEANING_FUNNEL = f"""{WITH_LISTS}
SELECT c.cohort,
       (SELECT count(*) FROM records r WHERE r.cohort = c.cohort) AS records,
       count(credit) AS credits,
       count(*) FILTER (is_series) AS series,
       count(*) FILTER (NOT is_series AND year IS NULL) AS undated,
       count(*) FILTER (NOT is_series AND year NOT BETWEEN 2011 AND 2016) AS outside_years,
       (SELECT count(*) FROM kept k WHERE k.cohort = c.cohort) AS kept,
       (SELECT count(DISTINCT record_no) FROM kept k WHERE k.cohort = c.cohort) AS kept_records,
       (SELECT count(DISTINCT name) FROM kept k WHERE k.cohort = c.cohort) AS kept_people
FROM cohorts c LEFT JOIN parsed USING (cohort) GROUP BY c.cohort"""

REPEATED_NAMES = f"""{WITH_LISTS}
SELECT name, count(*) FILTER (cohort = 1) AS in_actors,
       count(*) FILTER (cohort = 2) AS in_actresses, count(DISTINCT record_text) AS distinct_texts
FROM profiles SEMI JOIN kept USING (cohort, record_no) GROUP BY name HAVING count(*) > 1"""

DENSE_PERSON_IDS = f"""{WITH_LISTS}
SELECT person_id AS id, cohort, name, list(title ORDER BY title) AS titles
FROM ids JOIN members USING (person_id) GROUP BY ALL"""

QUARANTINE_CREDITS = WITH_LISTS + r""",
faults AS (
    SELECT cohort, record_no, 0 AS credit_no,
           CASE WHEN regexp_full_match(record_text, '[\x00-\x20]*') THEN 'blank'
                WHEN regexp_full_match(name, '[\x00-\x20]*') THEN 'no_name'
                WHEN len(credits) = 0 THEN 'no_credits'
                WHEN name[1] <= ' ' OR name[-1] <= ' ' THEN 'padded_name' END AS reason,
           record_text AS raw_text
    FROM profiles
    UNION ALL
    SELECT cohort, record_no, credit_no,
           CASE WHEN regexp_matches(credit, '(?:^| )\([0-9]{4}[^ ]*\)[\r\n]+\z')
                THEN 'year_at_line_end' ELSE 'no_year' END, credit
    FROM parsed WHERE year IS NULL
)
SELECT * FROM faults WHERE reason IS NOT NULL"""

MERGE_RECORD_UPDATES = f"""{WITH_LISTS}, {LATEST_UPDATES}
SELECT cohort, 'list' AS source, record_no AS source_id, name, record_text
FROM profiles ANTI JOIN latest USING (cohort, name)
UNION ALL
SELECT cohort, 'update', update_id, name, record_text FROM latest WHERE change_kind = 'put'"""

# Requires a preceding `later` CTE of labelled distances.
_CHANGES = f"""
earlier AS ({WITH_LISTS} SELECT * FROM labelled)
SELECT cohort, person_name AS name, earlier.distance AS old_distance, later.distance AS new_distance
FROM earlier FULL JOIN later USING (cohort, person_name)
WHERE earlier.distance IS DISTINCT FROM later.distance"""

REFRESH_DISTANCES = f"""
WITH merged AS ({MERGE_RECORD_UPDATES}),
later AS (
    WITH RECURSIVE records AS (SELECT cohort, source_id AS record_no, record_text FROM merged),
    {CREDITS}, {LIST_GRAPH}
    SELECT * FROM labelled
),
{_CHANGES}"""

LENIENT_DISTANCE_CHANGES = f"""
WITH repaired AS ({LENIENT_FILMOGRAPHIES}),
later AS (WITH RECURSIVE kept AS (FROM repaired), {LIST_GRAPH} SELECT * FROM labelled),
{_CHANGES}"""
