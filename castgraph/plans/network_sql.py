"""DuckDB SQL equivalents of the collaboration network queries."""

from castgraph.plans.inputs_sql import WITH_CATALOGUE

TITLE_CASTS = f"""{WITH_CATALOGUE}
SELECT title, list(person_id ORDER BY person_id) AS members,
       list(credits ORDER BY person_id) AS member_credits, count(*) AS cast_size
FROM members GROUP BY title"""

COLLABORATOR_PAIRS = f"""{WITH_CATALOGUE}
SELECT a.person_id AS src, b.person_id AS dst, count(*) AS shared_titles,
       sum(a.credits * b.credits)::BIGINT AS credit_pairs
FROM members a JOIN members b ON a.title = b.title AND a.person_id <> b.person_id GROUP BY ALL"""

ADJACENCY_LISTS = f"""{WITH_CATALOGUE}
SELECT src AS person_id, list(dst ORDER BY dst) AS neighbors, count(*) AS degree
FROM links GROUP BY src"""

TITLE_CAST_PAGES = f"""{WITH_CATALOGUE}
SELECT title, (place + 99) // 100 AS page, list(person_id ORDER BY person_id) AS members
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY person_id) AS place FROM members)
GROUP BY ALL"""

ADJACENCY_PAGES = f"""{WITH_CATALOGUE}
SELECT src AS person_id, (place + 99) // 100 AS page, list(dst ORDER BY dst) AS neighbors
FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY dst) AS place FROM links)
GROUP BY ALL"""

ANCHOR_EGO_NETWORKS = f"""{WITH_CATALOGUE},
circles AS (SELECT anchor_id, person_id FROM from_anchors WHERE distance <= 1)
SELECT a.anchor_id, src AS person_a, dst AS person_b, shared_titles
FROM links JOIN circles a ON a.person_id = src
JOIN circles b ON b.person_id = dst AND b.anchor_id = a.anchor_id
WHERE src < dst"""

GRAPH_SUMMARY = f"""{WITH_CATALOGUE}
SELECT (SELECT count(*) FROM works) AS titles,
       (SELECT count(*) FROM works WHERE cast_size = 1) AS solo_titles,
       (SELECT count(DISTINCT person_id) FROM members) AS people,
       (SELECT count(*) FROM degrees) AS linked_people,
       (SELECT count(*) FROM members) AS memberships,
       (SELECT count(*) FROM links WHERE src < dst) AS links,
       (SELECT coalesce(max(cast_size), 0) FROM works) AS largest_cast,
       (SELECT coalesce(max(degree), 0) FROM degrees) AS largest_degree"""

COHORT_TOTALS = f"""{WITH_CATALOGUE}
SELECT cohort, n, sum(n) OVER ()::BIGINT AS total, 100 * n / nullif(sum(n) OVER (), 0) AS pct
FROM (SELECT cohort, count(person_id) AS n FROM cohorts LEFT JOIN labelled USING (cohort)
      GROUP BY cohort)"""

CAREER_SUMMARIES = f"""{WITH_CATALOGUE}
SELECT person_id, person_name, cohort, count(DISTINCT title) AS titles,
       count(DISTINCT title) FILTER (billing = 1) AS lead_titles,
       min(release_year) AS first_year, max(release_year) AS last_year,
       coalesce(max(degree), 0) AS collaborators
FROM people LEFT JOIN usable USING (person_id) LEFT JOIN degrees USING (person_id) GROUP BY ALL"""

DEGREE_DISTRIBUTION = f"""{WITH_CATALOGUE},
counts AS (
    SELECT coalesce(degree, 0) AS degree, count(DISTINCT person_id) AS people
    FROM members LEFT JOIN degrees USING (person_id) GROUP BY 1
)
SELECT *, sum(people) OVER (ORDER BY degree DESC) / sum(people) OVER () AS share_at_least
FROM counts"""

_YEARLY_LINKS = """
yearly AS (
    SELECT DISTINCT a.year, a.person_id AS src, b.person_id AS dst
    FROM dated a JOIN dated b ON a.title = b.title AND a.person_id <> b.person_id
)"""

MOST_CONNECTED_PER_YEAR = f"""{WITH_CATALOGUE}, {_YEARLY_LINKS},
counts AS (SELECT year, src AS person_id, count(*) AS collaborators FROM yearly GROUP BY ALL)
SELECT year, cohort,
       row_number() OVER (
           PARTITION BY year, cohort ORDER BY collaborators DESC, person_id)::INT AS rank,
       person_id, person_name, collaborators
FROM counts JOIN people USING (person_id) QUALIFY rank <= 10"""

YEARLY_NETWORK_GROWTH = f"""{WITH_CATALOGUE}, {_YEARLY_LINKS},
active AS (
    SELECT year, count(DISTINCT title) AS titles, count(DISTINCT person_id) AS active_people,
           count(DISTINCT person_id) FILTER (year = debut) AS debuts
    FROM (SELECT *, min(year) OVER (PARTITION BY person_id) AS debut FROM dated) GROUP BY year
),
met AS (
    SELECT year, count(*) FILTER (year = since) AS fresh, count(*) FILTER (year > since) AS again
    FROM (SELECT *, min(year) OVER (PARTITION BY src, dst) AS since FROM yearly WHERE src < dst)
    GROUP BY year
)
SELECT active.*, coalesce(fresh, 0) AS new_links, coalesce(again, 0) AS repeated_links,
       sum(coalesce(fresh, 0)) OVER (ORDER BY year)::BIGINT AS total_links
FROM active LEFT JOIN met USING (year)"""

COHORT_MIXING = f"""{WITH_CATALOGUE},
ends AS (
    SELECT a.cohort AS src_cohort, b.cohort AS dst_cohort, src
    FROM links JOIN people a ON a.person_id = src JOIN people b ON b.person_id = dst
),
counts AS (
    SELECT src_cohort, dst_cohort, count(src) AS pairs
    FROM (SELECT a.cohort AS src_cohort, b.cohort AS dst_cohort FROM cohorts a, cohorts b)
    LEFT JOIN ends USING (src_cohort, dst_cohort) GROUP BY ALL
)
SELECT *, pairs / nullif(sum(pairs) OVER (PARTITION BY src_cohort), 0) AS share,
       sum(pairs) OVER (PARTITION BY dst_cohort) / nullif(sum(pairs) OVER (), 0) AS expected_share
FROM counts"""

TOP_COLLABORATORS = f"""{WITH_CATALOGUE}
SELECT src AS person_id,
       row_number() OVER (PARTITION BY src ORDER BY shared_titles DESC, dst)::INT AS rank,
       dst AS collaborator_id, shared_titles
FROM links QUALIFY rank <= 3"""

TITLE_CAST_OVERLAP = f"""{WITH_CATALOGUE},
seats AS (SELECT * FROM members JOIN works USING (title))
SELECT a.title AS title_a, b.title AS title_b, count(*) AS shared_people,
       count(*) / (max(a.cast_size + b.cast_size) - count(*)) AS jaccard
FROM seats a JOIN seats b ON a.person_id = b.person_id AND a.title < b.title
GROUP BY a.title, b.title HAVING count(*) >= 3"""

RECURRING_TRIOS = f"""{WITH_CATALOGUE}
SELECT a.person_id AS person_a, b.person_id AS person_b, c.person_id AS person_c,
       count(*) AS shared_titles
FROM members a JOIN members b ON a.title = b.title AND a.person_id < b.person_id
JOIN members c ON b.title = c.title AND b.person_id < c.person_id
GROUP BY ALL HAVING count(*) >= 3"""

COLLABORATOR_SUGGESTIONS = f"""{WITH_CATALOGUE},
regular AS (SELECT * FROM links WHERE shared_titles >= 2),
candidates AS (
    SELECT a.src, b.dst, count(*) AS common_partners
    FROM regular a JOIN regular b ON a.dst = b.src AND a.src <> b.dst GROUP BY ALL
)
SELECT src AS person_id,
       row_number() OVER (PARTITION BY src ORDER BY common_partners DESC, dst)::INT AS rank,
       dst AS candidate_id, common_partners
FROM candidates ANTI JOIN links USING (src, dst) QUALIFY rank <= 5"""

SIMILAR_FILMOGRAPHIES = f"""{WITH_CATALOGUE},
careers AS (SELECT person_id, count(*) AS titles FROM members GROUP BY ALL HAVING count(*) >= 3)
SELECT src AS person_a, dst AS person_b, shared_titles,
       shared_titles / (a.titles + b.titles - shared_titles) AS jaccard
FROM links JOIN careers a ON a.person_id = src JOIN careers b ON b.person_id = dst
WHERE src < dst AND jaccard >= 0.5"""

EXPORT_CREDIT_LISTS = WITH_CATALOGUE + r""",
rendered AS (
    SELECT person_id, title, title || '  [' || coalesce(min(role_name), '') || ']' AS credit
    FROM usable GROUP BY person_id, title
)
SELECT person_id, cohort,
       regexp_replace(person_name, '[\t\r\n]', ' ', 'g') || chr(9) || string_agg(
           regexp_replace(credit, '[\t\r\n]', ' ', 'g'), e'\n\t\t\t' ORDER BY title) AS record_text
FROM people JOIN rendered USING (person_id) GROUP BY person_id, cohort, person_name"""
