-- uses: flaws
SELECT s.*, p.concept_name AS parent_name, p.concept_code AS parent_code,
       c.concept_name AS child_name, c.concept_code AS child_code,
       c.domain_id AS child_domain, c.concept_class_id AS child_class,
       CASE WHEN p.concept_id IS NULL OR c.concept_id IS NULL THEN 'unknown_end'
            WHEN p.concept_id IN (SELECT concept_id FROM flaws)
                 OR c.concept_id IN (SELECT concept_id FROM flaws) THEN 'bad_concept'
            ELSE 'ok' END AS status
FROM (
    SELECT concept_id_1 AS parent_concept_id, concept_id_2 AS child_concept_id, count(*) AS copies
    FROM concept_relationship WHERE lower(rtrim(relationship_id, ' ')) = 'subsumes' GROUP BY ALL
) s
LEFT JOIN concept p ON p.concept_id = s.parent_concept_id
LEFT JOIN concept c ON c.concept_id = s.child_concept_id
