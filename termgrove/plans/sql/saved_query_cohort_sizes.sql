-- uses: criteria, facts_under
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY query_id) AS wanted
    FROM (SELECT DISTINCT query_id, c.* FROM query_concept_dependency JOIN criteria c ON c.id = lower(depends_on))
    WHERE query_id IS NOT NULL
),
cohorts AS (
    SELECT query_id, person_id
    FROM used u
    JOIN (SELECT DISTINCT fact_column, ancestor, person_id FROM facts_under) f
      ON f.fact_column = u.fact_column AND f.ancestor = u.concept_id
    GROUP BY query_id, wanted, person_id HAVING count(*) = wanted
)
SELECT query_id, wanted AS criteria, count(person_id) AS patients
FROM (SELECT DISTINCT query_id, wanted FROM used) LEFT JOIN cohorts USING (query_id)
GROUP BY ALL
