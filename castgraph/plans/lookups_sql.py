"""DuckDB reference implementations of the name and distance request queries expressible in SQL."""

from castgraph.plans.inputs_sql import WITH_CATALOGUE

TITLE_SPELLING_VARIANTS = """
WITH spellings AS (
    SELECT title, count(DISTINCT credit_id) AS credits,
           trim(regexp_replace(lower(nfc_normalize(title)), '[[:space:]]+', ' ', 'g'), ' ') AS plain
    FROM appearances WHERE title IS NOT NULL GROUP BY title
)
SELECT title,
       first(title) OVER (PARTITION BY plain ORDER BY credits DESC, title) AS preferred_title,
       credits
FROM spellings QUALIFY count(*) OVER (PARTITION BY plain) > 1"""

RESOLVE_REQUEST_NAMES = f"{WITH_CATALOGUE} SELECT * FROM resolved"

REQUEST_DISTANCES = f"""{WITH_CATALOGUE},
searched(from_id, to_id, distance) USING KEY (from_id, to_id) AS (
    SELECT DISTINCT from_id, from_id, 0 FROM resolved WHERE from_id IS NOT NULL
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT from_id, person_id AS to_id, distance + 1
        FROM (SELECT DISTINCT from_id, title, distance FROM searched JOIN members
              ON person_id = to_id WHERE distance < 6) JOIN members USING (title)
    ) ANTI JOIN recurring.searched USING (from_id, to_id)
)
SELECT request_id,
       CASE WHEN from_id IS NULL OR to_id IS NULL THEN 'unknown_name'
            WHEN distance IS NULL THEN 'not_within_six' ELSE 'found' END AS status,
       distance
FROM resolved LEFT JOIN searched USING (from_id, to_id)"""

ANCHOR_DISTANCE_BOUNDS = f"""{WITH_CATALOGUE}
SELECT request_id,
       CASE WHEN from_id = to_id THEN 0 ELSE max(abs(a.distance - b.distance)) END AS lower_bound,
       CASE WHEN from_id = to_id THEN 0 ELSE min(a.distance + b.distance) END AS upper_bound
FROM resolved LEFT JOIN from_anchors a ON a.person_id = from_id
LEFT JOIN from_anchors b ON b.person_id = to_id AND b.anchor_id = a.anchor_id
WHERE from_id IS NOT NULL AND to_id IS NOT NULL GROUP BY request_id, from_id, to_id"""

CURATE_CATALOGUE = """
WITH credits AS (
    SELECT DISTINCT appearances.*, cohort,
           trim(regexp_replace(lower(nfc_normalize(title)), '[[:space:]]+', ' ', 'g'), ' ') AS plain
    FROM appearances JOIN people USING (person_id) WHERE title IS NOT NULL
),
spellings AS (
    SELECT plain, title AS preferred FROM credits GROUP BY plain, title
    QUALIFY row_number() OVER (PARTITION BY plain ORDER BY count(*) DESC, title) = 1
),
years AS (
    SELECT plain, release_year AS year FROM credits WHERE year NOTNULL GROUP BY plain, year
    QUALIFY row_number() OVER (PARTITION BY plain ORDER BY count(*) DESC, year) = 1
)
SELECT preferred AS title, year, person_id, cohort, count(*) AS credits,
       count(DISTINCT episode) AS episodes, min(billing) AS billing
FROM credits JOIN spellings USING (plain) LEFT JOIN years USING (plain) GROUP BY ALL"""

SCORE_MERGE_RULES = rf"""{WITH_CATALOGUE},
dealt AS (
    SELECT person_id, title, row_number() OVER (PARTITION BY person_id ORDER BY title) % 2 AS half,
           regexp_extract(person_name, '(?s)^(.*)\(([IVXLC]+)\)\z', ['stem', 'mark']) AS name
    FROM members JOIN people USING (person_id)
),
entries AS (
    SELECT dealt.person_id, half, name, list(DISTINCT title) AS titles,
           list(DISTINCT others.person_id) FILTER (others.person_id <> dealt.person_id) AS circle
    FROM dealt JOIN members others USING (title) GROUP BY ALL
),
pairs AS (
    SELECT a, b FROM entries a JOIN entries b ON a.person_id = b.person_id AND a.half < b.half
    UNION ALL
    SELECT a, b FROM entries a JOIN entries b
    ON a.name.stem = b.name.stem AND a.name.mark < b.name.mark AND a.name.mark <> ''
),
cases AS (
    SELECT a.person_id = b.person_id AS same, list_has_any(a.titles, b.titles) AS together,
           coalesce(len(list_intersect(a.circle, b.circle)), 0) AS common
    FROM pairs
)
SELECT min_common::INT AS min_common, disjoint_titles,
       count(*) FILTER (same) AS true_merges, count(*) FILTER (NOT same) AS false_merges,
       true_merges / nullif(true_merges + false_merges, 0) AS "precision",
       true_merges / nullif((SELECT count(*) FROM cases WHERE same), 0) AS recall
FROM range(6) limits(min_common) CROSS JOIN (VALUES (false), (true)) flags(disjoint_titles)
LEFT JOIN cases ON common >= min_common AND NOT (disjoint_titles AND together)
GROUP BY min_common, disjoint_titles"""
