-- uses: links, allowed
-- The links that each import request reaches, whether or not it is valid.
WITH RECURSIVE walk(request_id, parent, child) AS (
    SELECT request_id, NULL::BIGINT, root_concept_id FROM import_request
    UNION
    SELECT w.request_id, l.parent, l.child
    FROM walk w
    JOIN links l ON l.parent = w.child
    JOIN allowed a ON a.request_id = w.request_id AND a.concept_id = l.child
)
SELECT * FROM walk WHERE parent IS NOT NULL
