WITH RECURSIVE valid AS (
    SELECT concept_id FROM concept WHERE invalid_reason IS NULL AND concept_id <> 0
),
pairs AS (
    SELECT concept_id_1, concept_id_2, lower(rtrim(relationship_id, ' ')) AS label FROM concept_relationship
    WHERE concept_id_1 IN (SELECT concept_id FROM concept) AND concept_id_2 IN (SELECT concept_id FROM concept)
),
successors(old_id, new_id, hops) USING KEY (old_id, new_id) AS (
    SELECT concept_id, concept_id, 0 FROM concept
    UNION ALL
    SELECT DISTINCT s.old_id, p.concept_id_2, s.hops + 1
    FROM successors s
    JOIN pairs p ON p.concept_id_1 = s.new_id AND p.label = 'concept replaced by'
    ANTI JOIN recurring.successors seen ON seen.old_id = s.old_id AND seen.new_id = p.concept_id_2
),
nearest AS (
    SELECT * FROM successors WHERE new_id IN (SELECT concept_id FROM valid)
    QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY hops, new_id) = 1
),
mapped AS (
    SELECT concept_id_1 AS source_id, min(concept_id_2) AS mapped_id
    FROM pairs WHERE label = 'maps to' AND concept_id_2 IN (SELECT concept_id FROM valid) GROUP BY ALL
)
SELECT DISTINCT condition_occurrence_id, person_id, condition_concept_id AS old_concept_id,
       coalesce(new_id, mapped_id, condition_concept_id) AS concept_id,
       CASE WHEN hops = 0 THEN 'kept' WHEN hops > 0 THEN 'replaced'
            WHEN mapped_id IS NOT NULL THEN 'mapped' ELSE 'unresolved' END AS action
FROM condition_occurrence
LEFT JOIN nearest ON old_id = condition_concept_id
LEFT JOIN mapped ON source_id = condition_source_concept_id
