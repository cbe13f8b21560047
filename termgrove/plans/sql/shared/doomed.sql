-- uses: undeletable
-- The nodes that each delete request removes on its own.
SELECT r.request_id, l.id, l.distance AS depth
FROM delete_request r JOIN lineage l ON l.above = lower(r.node_id)
WHERE l.above NOT IN (SELECT id FROM undeletable)
