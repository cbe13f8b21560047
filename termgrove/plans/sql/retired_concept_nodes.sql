-- uses: node_concepts
WITH RECURSIVE successors(concept_id, successor_id, hops) USING KEY (concept_id, successor_id) AS (
    SELECT concept_id, concept_id, 0 FROM concept WHERE invalid_reason IS NOT NULL
    UNION ALL
    SELECT DISTINCT s.concept_id, r.concept_id_2, s.hops + 1
    FROM successors s
    JOIN concept_relationship r
      ON r.concept_id_1 = s.successor_id AND lower(rtrim(r.relationship_id, ' ')) = 'concept replaced by'
    JOIN concept c ON c.concept_id = r.concept_id_2
    ANTI JOIN recurring.successors seen ON seen.concept_id = s.concept_id AND seen.successor_id = r.concept_id_2
),
best AS (
    SELECT s.* FROM successors s JOIN concept c ON c.concept_id = s.successor_id AND c.invalid_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY s.concept_id ORDER BY hops, successor_id) = 1
)
SELECT id, concept_id, successor_id AS replacement_id, hops
FROM node_concepts JOIN concept USING (concept_id) LEFT JOIN best USING (concept_id)
WHERE invalid_reason IS NOT NULL
