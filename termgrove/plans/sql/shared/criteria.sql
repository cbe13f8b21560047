-- uses: nodes
-- The nodes whose predicate tests a fact column against a concept.
SELECT id, found.fact_column, try_cast(found.concept AS BIGINT) AS concept_id
FROM (
    SELECT id, regexp_extract(
        sql_set_where,
        '^EXISTS \(SELECT 1 FROM concept_ancestor ca WHERE ca\.descendant_concept_id = @\.(\w+) AND ca\.ancestor_concept_id = (-?[0-9]+)\)$',
        ['fact_column', 'concept']) AS found
    FROM nodes
)
WHERE found.fact_column IN ('condition_concept_id', 'condition_source_concept_id')
