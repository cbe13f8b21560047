-- uses: nodes
-- The known concept that a node's external id begins with.
SELECT n.id, c.concept_id
FROM nodes n JOIN concept c ON c.concept_id::TEXT = split_part(n.external_id, ':', 2)
WHERE starts_with(lower(n.external_id), 'omop:' || c.concept_id || ':')
