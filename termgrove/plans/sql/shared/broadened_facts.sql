-- uses: ancestors
-- Each fact of a person with the nearest concept that ten persons share, and its day within that person's history.
WITH facts AS (SELECT DISTINCT * FROM condition_occurrence WHERE person_id IS NOT NULL),
common AS (
    SELECT ancestor FROM facts JOIN ancestors ON descendant = condition_concept_id
    GROUP BY ancestor HAVING count(DISTINCT person_id) >= 10
),
nearest AS (
    SELECT * FROM ancestors JOIN common USING (ancestor)
    QUALIFY row_number() OVER (PARTITION BY descendant ORDER BY levels, ancestor) = 1
)
SELECT condition_occurrence_id, person_id, ancestor AS concept_id, levels,
       condition_start_datetime::DATE - min(condition_start_datetime::DATE) OVER (PARTITION BY person_id) AS day_number
FROM facts LEFT JOIN nearest ON descendant = condition_concept_id
