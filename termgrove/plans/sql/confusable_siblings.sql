-- uses: nodes
SELECT parent_id, lower(rtrim(ui_display_name, ' ')) AS label_key, count(*) AS nodes,
       count(DISTINCT sql_set_where) AS predicates, min(id) AS first_id
FROM nodes
WHERE parent_id IS NOT NULL AND ui_display_name IS NOT NULL AND sql_set_where IS NOT NULL
GROUP BY parent_id, label_key HAVING predicates > 1
