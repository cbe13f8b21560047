-- uses: verdicts
SELECT request_id, status FROM verdicts
