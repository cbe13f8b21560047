-- uses: doomed, pointers
WITH weeks AS (
    SELECT request_id, dense_rank() OVER (ORDER BY date_trunc('week', requested_at)) AS week FROM delete_request
),
lives AS (
    SELECT table_name, row_id, min(week) AS gone_in
    FROM pointers LEFT JOIN doomed USING (id) LEFT JOIN weeks USING (request_id)
    GROUP BY ALL
),
versions AS (
    SELECT version,
           CASE WHEN version > 0 AND version = max(version) OVER () THEN 'resumed'
                WHEN version < max(version) OVER () - 2 THEN 'expired'
                ELSE 'kept' END AS status
    FROM (SELECT 0 UNION SELECT week FROM weeks) v(version)
)
SELECT version, table_name, status,
       if(status = 'expired', NULL, count(row_id) FILTER (gone_in IS NULL OR gone_in > version)) AS row_count
FROM versions, (
    (VALUES ('concept_tree'), ('panel_filter'), ('query_concept_dependency'), ('concept_constraint'),
            ('concept_specialization_group'), ('concept_tokenized_index'), ('concept_forward_index')) t(table_name)
    LEFT JOIN lives USING (table_name)
)
GROUP BY version, table_name, status
