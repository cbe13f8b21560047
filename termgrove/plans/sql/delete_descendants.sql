-- uses: doomed, pointers
SELECT table_name, row_id FROM pointers
EXCEPT
SELECT table_name, row_id FROM pointers JOIN doomed USING (id)
