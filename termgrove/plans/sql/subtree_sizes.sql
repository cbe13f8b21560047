-- uses: browsable, lineage, pointers
SELECT b.id, count(DISTINCT l.id) FILTER (distance = 1) AS children, count(DISTINCT l.id) AS descendants,
       coalesce(max(distance), 0) AS height, count(DISTINCT p.table_name || p.row_id) AS dependent_rows
FROM browsable b
LEFT JOIN lineage l ON l.above = b.id
LEFT JOIN (SELECT * FROM pointers WHERE table_name <> 'concept_tree') p ON p.id = l.id
GROUP BY b.id
