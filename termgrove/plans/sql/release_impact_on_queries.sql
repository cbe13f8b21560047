-- uses: criteria, coded_facts, dated_ancestors
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY query_id) AS wanted
    FROM (SELECT DISTINCT query_id, c.* FROM query_concept_dependency JOIN criteria c ON c.id = lower(depends_on))
    WHERE query_id IS NOT NULL
),
pairs AS (
    SELECT year(day) = 2024 AS is_new, ancestor, descendant FROM dated_ancestors
    UNION ALL
    SELECT unnest([false, true]), concept_id, concept_id FROM concept
),
cohorts AS (
    SELECT query_id, person_id, is_new
    FROM used u
    JOIN (SELECT DISTINCT is_new, fact_column, ancestor, person_id
          FROM coded_facts JOIN pairs ON descendant = concept_id WHERE person_id IS NOT NULL) f
      ON f.fact_column = u.fact_column AND f.ancestor = u.concept_id
    GROUP BY query_id, wanted, person_id, is_new HAVING count(*) = wanted
)
SELECT query_id, count(*) FILTER (NOT was_in) AS gained, count(*) FILTER (NOT is_in) AS lost,
       count(*) FILTER (was_in AND is_in) AS kept
FROM (SELECT query_id, person_id, bool_or(NOT is_new) AS was_in, bool_or(is_new) AS is_in FROM cohorts GROUP BY ALL)
GROUP BY query_id HAVING gained + lost > 0
