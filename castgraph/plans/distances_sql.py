"""DuckDB SQL reference implementations of the distance queries."""

from castgraph.plans.inputs_sql import DISTANCES, LINKS, WITH_CATALOGUE

DISTANCE_SHARES = f"""{WITH_CATALOGUE}
SELECT cohort, distance, count(person_id) AS n,
       100 * n / nullif((SELECT count(*) FROM labelled l WHERE l.cohort = cells.cohort), 0) AS pct
FROM (FROM cohorts, hops) cells LEFT JOIN labelled USING (cohort, distance)
GROUP BY cohort, distance"""

REACH_RATIOS = f"""{WITH_CATALOGUE},
scopes(scope, cohort) AS (VALUES ('actors', 1), ('actresses', 2), ('all', 1), ('all', 2))
SELECT scope, count(*) FILTER (distance > 0) AS reached, count(person_id) AS total,
       count(*) FILTER (distance > 0) / nullif(count(person_id), 0) AS ratio
FROM scopes LEFT JOIN labelled USING (cohort) GROUP BY scope"""

DISTANCE_ROSTER = f"""{WITH_CATALOGUE}
SELECT cohort, row_number() OVER (PARTITION BY cohort ORDER BY person_name, person_id) AS position,
       person_id, person_name
FROM labelled WHERE distance = 6"""

RESUMABLE_DISTANCES = f"{WITH_CATALOGUE} SELECT * FROM labelled"

FRONTIER_ROUNDS = f"""{WITH_CATALOGUE}
SELECT h.distance AS hop,
       count(*) FILTER (d.distance = h.distance - 1) AS frontier,
       coalesce(sum(degree) FILTER (d.distance = h.distance - 1), 0)::BIGINT AS offers,
       count(*) FILTER (d.distance = h.distance) AS newly_reached,
       count(*) FILTER (d.distance <= h.distance) AS reached,
       count(degree) FILTER (coalesce(d.distance, 7) > h.distance) AS unreached
FROM hops h LEFT JOIN (FROM distances JOIN degrees USING (person_id)) d ON true GROUP BY 1"""

REACH_STATUS = f"""{WITH_CATALOGUE}
SELECT person_id, distance,
       CASE WHEN distance = 0 THEN 'origin'
            WHEN distance <= 6 THEN 'within_six'
            WHEN distance > 6 THEN 'beyond_six'
            WHEN person_id IN (SELECT person_id FROM degrees) THEN 'disconnected'
            WHEN person_id IN (SELECT person_id FROM members) THEN 'no_collaborator'
            ELSE 'no_credit' END AS status
FROM people LEFT JOIN (FROM unlimited WHERE source_id = (FROM origin)) USING (person_id)"""

SHORTEST_PATH_COUNTS = f"""{WITH_CATALOGUE},
counted(person_id, distance, predecessors, chains) AS (
    SELECT person_id, 0, 0::BIGINT, 1::BIGINT FROM origin
    UNION ALL
    SELECT r.person_id, r.distance, count(*), sum(c.chains)::BIGINT
    FROM counted c JOIN links ON src = c.person_id
    JOIN reached r ON r.person_id = dst AND r.distance = c.distance + 1
    GROUP BY r.person_id, r.distance
)
SELECT * FROM counted WHERE distance > 0"""

TITLE_DISTANCES = f"""{WITH_CATALOGUE}
SELECT title, count(*) AS cast_size, min(distance) AS distance,
       first(person_id ORDER BY distance, person_id) FILTER (distance NOTNULL) AS nearest_id
FROM members LEFT JOIN reached USING (person_id) GROUP BY title"""

DISTANCES_BY_YEAR_WINDOW = WITH_CATALOGUE + r""",
windows AS (SELECT unnest(range(2011, 2019))::INT AS last_year),
films AS (SELECT * FROM dated WHERE NOT regexp_matches(title, '^[\x00-\x20]*"')),
window_walks(last_year, person_id, distance) AS (
    SELECT last_year, person_id, 0 FROM windows, origin
    UNION
    SELECT last_year, b.person_id, distance + 1
    FROM window_walks JOIN films a USING (person_id) JOIN films b ON a.title = b.title
    WHERE distance < 6 AND a.year BETWEEN last_year - 5 AND last_year
),
nearest AS (SELECT last_year, person_id, min(distance) AS distance FROM window_walks GROUP BY ALL)
SELECT last_year, distance, count(person_id) AS n
FROM (FROM windows, hops) LEFT JOIN nearest USING (last_year, distance) GROUP BY ALL"""

DISTANCES_WITHOUT_HUBS = f"""{WITH_CATALOGUE},
ordinary AS (
    SELECT person_id FROM degrees ANTI JOIN origin USING (person_id)
    QUALIFY row_number() OVER (ORDER BY degree DESC, person_id) > ceil(count(*) OVER () / 100)
),
detours(person_id, steps) AS (
    SELECT person_id, 0 FROM origin
    UNION
    SELECT dst, steps + 1 FROM detours JOIN links ON src = person_id
    WHERE steps < 6 AND dst IN (FROM ordinary)
)
SELECT coalesce(distance, 7) AS old_distance, coalesce(steps, 7) AS new_distance, count(*) AS people
FROM ordinary LEFT JOIN reached USING (person_id)
LEFT JOIN (SELECT person_id, min(steps) AS steps FROM detours GROUP BY ALL) USING (person_id)
GROUP BY ALL"""

TIE_STRENGTH_DISTANCES = f"""{WITH_CATALOGUE},
cheapest(person_id, cost) USING KEY (person_id) AS (
    SELECT person_id, 0::DOUBLE FROM origin
    UNION ALL
    SELECT dst, min(f.cost + 1 / shared_titles)
    FROM cheapest f JOIN links ON src = f.person_id
    LEFT JOIN recurring.cheapest known ON known.person_id = dst
    WHERE known.cost IS NULL OR f.cost + 1 / shared_titles < known.cost GROUP BY dst
)
SELECT person_id, cost FROM degrees LEFT JOIN cheapest USING (person_id)"""

EARLIEST_REACH = f"""{WITH_CATALOGUE},
heard(person_id, year) AS (
    SELECT person_id, -2147483648 FROM origin
    UNION
    SELECT b.person_id, b.year
    FROM heard JOIN dated a USING (person_id) JOIN dated b ON a.title = b.title
    WHERE a.year >= heard.year
)
SELECT person_id, min(year)::INT AS year FROM heard ANTI JOIN origin USING (person_id)
GROUP BY person_id"""

NEAREST_ANCHOR = f"""{WITH_CATALOGUE}
SELECT person_id, first(anchor_id ORDER BY distance, anchor_id) AS anchor_id,
       min(distance) AS distance
FROM degrees LEFT JOIN (FROM from_anchors WHERE distance <= 6) USING (person_id)
GROUP BY person_id"""

ANCHOR_CLOSENESS = f"""{WITH_CATALOGUE},
buckets AS (
    SELECT anchor_id, distance, count(person_id) AS n
    FROM (FROM anchor_ids, hops) LEFT JOIN from_anchors USING (anchor_id, distance) GROUP BY ALL
)
SELECT anchor_id, list(n ORDER BY distance) AS at_distance, sum(n)::BIGINT AS reached,
       sum(n * distance) / nullif(sum(n), 0) AS mean_distance, sum(n / distance) AS harmonic
FROM buckets GROUP BY anchor_id"""

COPURCHASE_DISTANCES = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT o_custkey AS person_id, l_partkey AS title
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
),
{LINKS},
origin AS (SELECT min(person_id) AS person_id FROM degrees),
{DISTANCES}
SELECT person_id AS customer_id, distance FROM distances"""
