-- uses: parent_choices
SELECT id, parent_id, row_number() OVER (ORDER BY id) AS position
FROM parent_choices WHERE parent_id IS NOT NULL ORDER BY id LIMIT 100
