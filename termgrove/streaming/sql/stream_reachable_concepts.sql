-- uses: ancestors
SELECT ancestor AS root_concept_id, descendant AS concept_id, levels AS depth
FROM ancestors WHERE levels > 0 AND ancestor IN (SELECT root_concept_id FROM import_request)
