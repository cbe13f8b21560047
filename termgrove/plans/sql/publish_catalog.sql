-- uses: nodes, pointers
SELECT 'concept_tree' AS table_name, id AS row_id, parent_id AS refers_to, root_id FROM nodes
UNION ALL
SELECT table_name, row_id, max(id) FILTER (column_name <> 'root_id'), max(id) FILTER (column_name = 'root_id')
FROM pointers WHERE table_name <> 'concept_tree' GROUP BY ALL
