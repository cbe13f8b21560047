-- uses: refreshed_requests, new_nodes, node_concepts, pointers
SELECT p.table_name, p.row_id::BIGINT AS row_key, p.id AS old_id, arg_min(n.node_key, n.parent) AS new_node_key
FROM pointers p
JOIN cleared c USING (id)
JOIN refreshed_requests r USING (request_id)
LEFT JOIN node_concepts k ON k.id = p.id
LEFT JOIN new_nodes n ON n.request_id = r.request_id AND n.child = k.concept_id
WHERE p.table_name IN ('panel_filter', 'query_concept_dependency', 'concept_constraint', 'concept_specialization_group')
GROUP BY p.table_name, p.row_id, p.id
