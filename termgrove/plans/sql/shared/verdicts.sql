-- uses: reached_links, flaws, nodes
-- Each import request with its status and the length of its longest path.
WITH RECURSIVE walk(request_id, concept_id, depth) AS (
    SELECT request_id, root_concept_id, 0 FROM import_request
    UNION
    SELECT w.request_id, l.child, w.depth + 1
    FROM walk w JOIN reached_links l ON l.request_id = w.request_id AND l.parent = w.concept_id
    WHERE w.depth <= 101
),
findings AS (
    SELECT request_id, max(depth) AS levels, bool_or(concept_id IN (SELECT concept_id FROM flaws)) AS flawed
    FROM walk GROUP BY request_id
)
SELECT r.* REPLACE (lower(r.target_id) AS target_id, coalesce(r.batch_size, 100000)::BIGINT AS batch_size),
       f.levels,
       'OMOP:' || c.concept_id || ':' || c.concept_code AS stamp,
       CASE WHEN r.batch_size < 1 OR r.concept_id_column IS NULL
                 OR NOT regexp_full_match(r.concept_id_column, '[A-Za-z_][A-Za-z0-9_]*') THEN 'bad_argument'
            WHEN t.root_id IS NULL THEN 'bad_target'
            WHEN c.concept_id IS NULL THEN 'unknown_root'
            WHEN f.levels = 0 THEN 'empty'
            WHEN f.levels > 101 THEN 'too_deep'
            WHEN f.flawed THEN 'bad_concept'
            ELSE 'ok' END AS status
FROM import_request r
JOIN findings f USING (request_id)
LEFT JOIN nodes t ON t.id = lower(r.target_id)
LEFT JOIN concept c ON c.concept_id = r.root_concept_id
