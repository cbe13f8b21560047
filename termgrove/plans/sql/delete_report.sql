-- uses: doomed, pointers
SELECT r.request_id, rules.*,
       coalesce(lower(r.node_id) IN (SELECT id FROM undeletable), false) AS refused,
       count(removed.row_id) AS rows_removed
FROM delete_request r
CROSS JOIN (VALUES ('concept_tree', 'id'), ('panel_filter', 'concept_id'), ('query_concept_dependency', 'depends_on'),
                   ('concept_constraint', 'concept_id'), ('concept_specialization_group', 'concept_id'),
                   ('concept_tokenized_index', 'concept_id'), ('concept_forward_index', 'concept_id'),
                   ('concept_forward_index', 'root_id')) rules(table_name, column_name)
LEFT JOIN (
    SELECT request_id, table_name, row_id, min(column_name) AS column_name
    FROM pointers JOIN doomed USING (id) GROUP BY ALL
) removed USING (request_id, table_name, column_name)
GROUP BY r.request_id, r.node_id, rules.table_name, rules.column_name
