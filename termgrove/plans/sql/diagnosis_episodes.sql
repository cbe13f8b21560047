WITH days AS (
    SELECT person_id, condition_concept_id AS concept_id, CAST(condition_start_datetime AS DATE) AS day,
           count(DISTINCT condition_occurrence_id) AS facts
    FROM condition_occurrence
    WHERE person_id IS NOT NULL AND condition_concept_id IS NOT NULL AND condition_start_datetime IS NOT NULL
    GROUP BY ALL
), paused AS (
    SELECT *, day - lag(day) OVER (PARTITION BY person_id, concept_id ORDER BY day) AS pause FROM days
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 30) OVER (PARTITION BY person_id, concept_id ORDER BY day) AS episode
    FROM paused
)
SELECT person_id, concept_id, episode, min(day) AS first_day, max(day) AS last_day, CAST(sum(facts) AS BIGINT) AS facts
FROM numbered GROUP BY ALL
