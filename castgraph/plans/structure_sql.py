"""DuckDB SQL equivalents of the graph structure queries that can be expressed in SQL."""

from castgraph.plans.inputs_sql import WITH_CATALOGUE

CONNECTED_COMPONENTS = f"""{WITH_CATALOGUE},
smallest(person_id, component_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM members
    UNION ALL
    SELECT dst, min(f.component_id)
    FROM smallest f JOIN links ON src = f.person_id
    JOIN recurring.smallest known ON known.person_id = dst
    WHERE f.component_id < known.component_id GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest"""

CLUSTERING_COEFFICIENTS = f"""{WITH_CATALOGUE},
closed AS (
    SELECT a.src AS person_id, count(*) AS n
    FROM links a JOIN links b ON a.src = b.src AND a.dst < b.dst
    JOIN links c ON c.src = a.dst AND c.dst = b.dst GROUP BY ALL
)
SELECT person_id, degree, coalesce(n, 0) AS triangles,
       triangles / nullif(degree * (degree - 1) / 2, 0) AS coefficient
FROM degrees LEFT JOIN closed USING (person_id)"""
