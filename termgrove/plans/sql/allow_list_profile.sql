-- uses: ancestors
SELECT ancestor AS root_concept_id, coalesce(lower(rtrim(c.domain_id, ' ')), '') AS domain_id,
       coalesce(lower(rtrim(c.concept_class_id, ' ')), '') AS concept_class_id,
       count(*) AS concepts, min(levels) AS min_depth
FROM ancestors JOIN concept c ON c.concept_id = descendant
WHERE levels > 0 AND ancestor IN (SELECT root_concept_id FROM import_request)
GROUP BY 1, 2, 3
