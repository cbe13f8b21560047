-- uses: criteria, facts_under, lineage
WITH unused AS (
    SELECT id FROM criteria c ANTI JOIN facts_under f ON f.fact_column = c.fact_column AND f.ancestor = c.concept_id
)
SELECT id, parent_id, external_id
FROM nodes JOIN unused USING (id)
WHERE id NOT IN (SELECT above FROM lineage WHERE id NOT IN (SELECT id FROM unused))
