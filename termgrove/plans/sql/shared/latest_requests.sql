-- uses: verdicts
-- The valid import request with the highest id for each target.
SELECT * FROM verdicts WHERE status = 'ok'
QUALIFY request_id = max(request_id) OVER (PARTITION BY target_id)
