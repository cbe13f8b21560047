-- uses: reached_links, verdicts
SELECT request_id, parent AS parent_concept_id, child AS child_concept_id
FROM reached_links JOIN verdicts USING (request_id)
WHERE status = 'ok'
