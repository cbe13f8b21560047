-- uses: nodes
SELECT n.id, n.is_parent AS old_is_parent, count(c.id) > 0 AS is_parent, count(c.id) AS children
FROM nodes n LEFT JOIN nodes c ON c.parent_id = n.id
GROUP BY n.id, n.is_parent
HAVING n.is_parent IS DISTINCT FROM (count(c.id) > 0)
