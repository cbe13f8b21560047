-- uses: nodes, pointers
SELECT table_name, row_id::BIGINT AS row_key, column_name, id AS missing_id
FROM pointers WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM nodes)
