-- uses: node_concepts, ancestors
SELECT f.concept_id, f.concept_id IN (SELECT concept_id FROM concept) AS is_known, facts, patients,
       ancestor AS nearest_concept_id, levels
FROM (
    SELECT condition_concept_id AS concept_id, count(DISTINCT condition_occurrence_id) AS facts,
           count(DISTINCT person_id) AS patients
    FROM condition_occurrence WHERE condition_concept_id IS NOT NULL GROUP BY ALL
) f
LEFT JOIN (SELECT * FROM ancestors WHERE ancestor IN (SELECT concept_id FROM node_concepts)) ON descendant = f.concept_id
WHERE f.concept_id NOT IN (SELECT concept_id FROM node_concepts)
QUALIFY row_number() OVER (PARTITION BY f.concept_id ORDER BY levels, ancestor) = 1
