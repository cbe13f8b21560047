-- uses: lineage
SELECT l.id, lower(rtrim(c.constraint_type, ' ')) AS constraint_type,
       lower(rtrim(c.constraint_value, ' ')) AS constraint_value,
       arg_min(above, distance) AS source_id, min(distance) AS distance
FROM (SELECT * FROM lineage UNION ALL SELECT id, id, 0 FROM nodes) l
JOIN concept_constraint c ON lower(c.concept_id) = l.above
WHERE c.constraint_type IS NOT NULL AND c.constraint_value IS NOT NULL AND l.above IN (SELECT id FROM nodes)
GROUP BY 1, 2, 3
