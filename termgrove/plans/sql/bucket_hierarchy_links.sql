-- uses: links, flaws
SELECT parent AS parent_concept_id, child AS child_concept_id,
       lower(rtrim(domain_id, ' ')) AS domain_key, lower(rtrim(concept_class_id, ' ')) AS class_key,
       child IN (SELECT concept_id FROM flaws) AS unusable
FROM links JOIN concept ON concept_id = child
