-- uses: doomed, pointers
SELECT table_name, row_id, min(request_id) AS request_id FROM pointers JOIN doomed USING (id) GROUP BY ALL
