-- uses: doomed, pointers
SELECT table_name,
       count(DISTINCT row_id) AS rows_before,
       count(DISTINCT row_id) AS rows_while_stopped,
       count(DISTINCT row_id) - count(DISTINCT row_id) FILTER (request_id IS NOT NULL) AS rows_after
FROM (VALUES ('concept_tree'), ('panel_filter'), ('query_concept_dependency'), ('concept_constraint'),
             ('concept_specialization_group'), ('concept_tokenized_index'), ('concept_forward_index')) t(table_name)
LEFT JOIN pointers USING (table_name)
LEFT JOIN doomed USING (id)
GROUP BY table_name
