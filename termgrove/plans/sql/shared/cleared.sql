-- uses: latest_requests, undeletable
-- The nodes that a refresh removes, once for each target above them.
SELECT l.id, r.request_id
FROM latest_requests r JOIN lineage l ON l.above = r.target_id
WHERE r.target_id NOT IN (SELECT id FROM undeletable)
