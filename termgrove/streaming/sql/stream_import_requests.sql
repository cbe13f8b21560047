-- uses: new_nodes
SELECT request_id, status, count(child) AS nodes, count(*) FILTER (is_parent) AS parent_nodes,
       count(*) FILTER (parent = root_concept_id) AS target_children
FROM verdicts LEFT JOIN new_nodes USING (request_id)
GROUP BY ALL
