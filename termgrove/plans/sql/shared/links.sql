-- The distinct parent-child pairs of known concepts.
SELECT DISTINCT concept_id_1 AS parent, concept_id_2 AS child
FROM concept_relationship
WHERE lower(rtrim(relationship_id, ' ')) = 'subsumes'
  AND concept_id_1 IN (SELECT concept_id FROM concept)
  AND concept_id_2 IN (SELECT concept_id FROM concept)
