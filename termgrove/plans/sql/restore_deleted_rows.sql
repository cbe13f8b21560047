-- uses: doomed, pointers, nodes
SELECT table_name, row_id, if(table_name = 'concept_tree', n.parent_id, owner.id) AS refers_to, request_id
FROM (
    SELECT table_name, row_id, min(request_id) AS request_id
    FROM pointers JOIN doomed USING (id) JOIN delete_request USING (request_id)
    GROUP BY ALL HAVING min(requested_at) >= TIMESTAMP '2025-01-08 00:00:00'
)
JOIN (SELECT * FROM pointers WHERE column_name <> 'root_id') owner USING (table_name, row_id)
LEFT JOIN nodes n ON n.id = owner.id
