-- uses: new_nodes
SELECT request_id, batch, min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS nodes,
       max_row_id, least(max_row_id, (batch + 1) * (batch_size + 1)) AS progress
FROM (
    SELECT request_id, batch_size, count(*) OVER (PARTITION BY request_id) AS max_row_id,
           row_number() OVER (PARTITION BY request_id ORDER BY node_key) AS row_id,
           row_id // (batch_size + 1) AS batch
    FROM new_nodes JOIN verdicts USING (request_id)
)
GROUP BY request_id, batch, batch_size, max_row_id
