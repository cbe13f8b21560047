-- uses: new_nodes
WITH RECURSIVE paths(request_id, path, depth, parent_concept_id, concept_id, is_parent) AS (
    SELECT request_id, root_concept_id::TEXT, 0, NULL::BIGINT, root_concept_id, true FROM import_request
    UNION ALL
    SELECT p.request_id, p.path || '/' || n.child, p.depth + 1, n.parent, n.child, n.is_parent
    FROM paths p JOIN new_nodes n ON n.request_id = p.request_id AND n.parent = p.concept_id
)
SELECT * FROM paths WHERE depth > 0
