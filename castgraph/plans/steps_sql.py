"""DuckDB SQL equivalents of the distance job's steps."""

from castgraph.plans.inputs_sql import WITH_LISTS

_CREDITS = (
    "coalesce(list(credit ORDER BY credit_no) FILTER (credit NOTNULL), []) AS credits"
)
_TITLES = "list(title ORDER BY credit_no) AS titles"

SPLIT_RECORDS = (
    f"{WITH_LISTS} SELECT cohort, record_no, name, fields AS credits FROM fields"
)

DROP_EMPTY_CREDITS = (
    f"{WITH_LISTS} SELECT cohort, record_no, name, credits FROM profiles"
)

EXCLUDE_SERIES = f"""{WITH_LISTS}
SELECT cohort, record_no, name, {_CREDITS}
FROM fields LEFT JOIN (FROM parsed WHERE NOT is_series) USING (cohort, record_no, name)
GROUP BY ALL"""

FILTER_YEARS = f"""{WITH_LISTS}
SELECT cohort, record_no, name, {_CREDITS}
FROM fields LEFT JOIN kept USING (cohort, record_no, name) GROUP BY ALL"""

DROP_CREDITLESS = (
    f"{WITH_LISTS} SELECT cohort, record_no, name, {_CREDITS} FROM kept GROUP BY ALL"
)

EXTRACT_YEARS = f"""{WITH_LISTS}
SELECT cohort, record_no, name, credit, year FROM parsed WHERE NOT is_series"""

NORMALIZE_TITLES = f"""{WITH_LISTS}
SELECT cohort, record_no, name, {_CREDITS}, {_TITLES} FROM kept GROUP BY ALL"""

TAG_COHORT = f"""{WITH_LISTS}
SELECT record_no, name, {_TITLES}, cohort FROM kept WHERE cohort = 1 GROUP BY ALL"""

UNION_COHORTS = (
    f"{WITH_LISTS} SELECT record_no, name, {_TITLES}, cohort FROM kept GROUP BY ALL"
)

ASSIGN_IDS = f"{WITH_LISTS} SELECT cohort, name, person_id FROM ids"

PEOPLE_DIMENSION = (
    f"{WITH_LISTS} SELECT person_id, name AS person_name, cohort FROM ids"
)

LOOKUP_SEED = f"{WITH_LISTS} SELECT person_id FROM origin WHERE person_id IS NOT NULL"

ENCODE_FILMOGRAPHIES = f"""{WITH_LISTS}
SELECT person_id, {_TITLES} FROM kept JOIN ids USING (cohort, name) GROUP BY person_id, record_no"""

EXPLODE_APPEARANCES = f"""{WITH_LISTS}
SELECT person_id, title FROM kept JOIN ids USING (cohort, name)"""

COUNT_TITLES = f"{WITH_LISTS} SELECT count(DISTINCT title) AS n_titles FROM kept"

INIT_DISTANCES = f"""{WITH_LISTS}
SELECT person_id, CASE WHEN distance = 0 THEN 0 END AS distance FROM distances"""

EXPAND_FRONTIER = f"""{WITH_LISTS}
SELECT person_id, 1 AS distance FROM members
WHERE title IN (SELECT title FROM members JOIN origin USING (person_id))"""

MERGE_MIN_DISTANCES = f"""{WITH_LISTS}
SELECT person_id, CASE WHEN distance <= 1 THEN distance END AS distance FROM distances"""

SHORTEST_HOPS = f"{WITH_LISTS} SELECT * FROM reached"

LABEL_DISTANCES = f"{WITH_LISTS} SELECT * FROM labelled"

SELECT_COHORT = f"{WITH_LISTS} SELECT * FROM labelled WHERE cohort = 2"

DISTANCE_HISTOGRAM = f"""{WITH_LISTS}
SELECT cohort, distance, count(person_id) AS n
FROM (FROM cohorts, hops) LEFT JOIN labelled USING (cohort, distance) GROUP BY ALL"""

PEOPLE_AT_DISTANCE = f"""{WITH_LISTS}
SELECT cohort, person_id, person_name FROM labelled WHERE distance = 6"""

NUMBERED_ROSTER = f"""{WITH_LISTS}
SELECT cohort, row_number() OVER (PARTITION BY cohort ORDER BY person_name) AS position,
       person_id, person_name
FROM labelled WHERE distance = 6"""
