-- uses: cleared
-- The requests that a refresh imports.
SELECT * FROM latest_requests
WHERE target_id NOT IN (SELECT id FROM undeletable) AND target_id NOT IN (SELECT id FROM cleared)
