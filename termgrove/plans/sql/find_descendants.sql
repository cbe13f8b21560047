-- uses: doomed
SELECT request_id, id, parent_id, root_id, depth,
       row_number() OVER (PARTITION BY request_id ORDER BY id DESC) AS position
FROM doomed JOIN nodes USING (id)
