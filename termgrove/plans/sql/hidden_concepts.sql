-- uses: reached_links, ancestors
SELECT r.request_id, a.descendant AS concept_id, a.levels AS depth
FROM import_request r
JOIN ancestors a ON a.ancestor = r.root_concept_id AND a.levels > 0
JOIN allowed k ON k.request_id = r.request_id AND k.concept_id = a.descendant
ANTI JOIN reached_links l ON l.request_id = r.request_id AND l.child = a.descendant
