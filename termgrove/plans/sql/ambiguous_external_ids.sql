-- uses: nodes
SELECT s.*, (SELECT count(*) FROM nodes WHERE lower(rtrim(external_parent_id, ' ')) = external_key) AS referring_nodes
FROM (
    SELECT lower(rtrim(external_id, ' ')) AS external_key, count(*) AS nodes,
           count(DISTINCT root_id) AS roots, count(DISTINCT add_datetime) AS runs,
           count(*) FILTER (id IN (SELECT parent_id FROM nodes)) AS nodes_with_children
    FROM nodes WHERE external_key <> '' GROUP BY external_key HAVING count(*) > 1
) s
