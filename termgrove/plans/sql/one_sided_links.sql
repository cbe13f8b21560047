WITH down AS (
    SELECT concept_id_1 AS parent_concept_id, concept_id_2 AS child_concept_id
    FROM concept_relationship WHERE lower(rtrim(relationship_id, ' ')) = 'subsumes'
),
up AS (
    SELECT concept_id_2, concept_id_1 FROM concept_relationship WHERE lower(rtrim(relationship_id, ' ')) = 'is a'
)
SELECT *, 'Is a' AS missing FROM (FROM down EXCEPT FROM up)
UNION ALL
SELECT *, 'Subsumes' FROM (FROM up EXCEPT FROM down)
