-- uses: lineage
WITH stopped AS (
    SELECT id FROM nodes
    WHERE external_parent_id IS NOT NULL AND root_id IS NOT NULL AND add_datetime IS NOT NULL
    QUALIFY bool_or(parent_id IS NULL) OVER (PARTITION BY root_id, add_datetime)
)
SELECT id, add_datetime, if(id IN (SELECT id FROM stopped), 'stopped_run', 'descendant') AS reason
FROM nodes
WHERE id IN (SELECT id FROM stopped UNION SELECT id FROM lineage WHERE above IN (SELECT id FROM stopped))
