-- uses: dated_ancestors
SELECT ancestor AS ancestor_concept_id, descendant AS descendant_concept_id,
       CASE WHEN old_levels IS NULL THEN 'insert' WHEN new_levels IS NULL THEN 'delete' ELSE 'update' END AS action,
       old_levels, new_levels
FROM (
    SELECT ancestor, descendant, min(levels) FILTER (year(day) = 2023) AS old_levels,
           min(levels) FILTER (year(day) = 2024) AS new_levels
    FROM dated_ancestors GROUP BY ALL
)
WHERE old_levels IS DISTINCT FROM new_levels
