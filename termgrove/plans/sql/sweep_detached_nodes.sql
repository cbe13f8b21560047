-- uses: lineage
WITH ends AS (
    SELECT id AS break_id,
           CASE WHEN parent_id IS NOT NULL THEN 'missing_parent'
                WHEN external_parent_id IS NOT NULL THEN 'unlinked' ELSE 'top' END AS kind
    FROM nodes WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM nodes)
),
ending AS (
    SELECT break_id AS id, * FROM ends
    UNION ALL
    SELECT l.id, e.* FROM lineage l JOIN ends e ON e.break_id = l.above
)
SELECT id, coalesce(kind, 'cycle') AS cause, break_id FROM nodes LEFT JOIN ending USING (id) WHERE cause <> 'top'
