-- uses: nodes
SELECT n.*,
       CASE WHEN parent_concept_id NOT IN (SELECT concept_id FROM concept)
              OR child_concept_id NOT IN (SELECT concept_id FROM concept) THEN 'unknown_end'
            WHEN count(concept_id_1) = 0 THEN 'withdrawn'
            ELSE 'not_in_force' END AS problem
FROM (
    SELECT id,
           try_cast(split_part(external_parent_id, ':', 2) AS BIGINT) AS parent_concept_id,
           try_cast(split_part(external_id, ':', 2) AS BIGINT) AS child_concept_id
    FROM nodes
    WHERE starts_with(lower(external_parent_id), 'omop:' || parent_concept_id || ':')
      AND starts_with(lower(external_id), 'omop:' || child_concept_id || ':')
) n
LEFT JOIN concept_relationship
  ON concept_id_1 = parent_concept_id AND concept_id_2 = child_concept_id
 AND lower(rtrim(relationship_id, ' ')) = 'subsumes'
GROUP BY id, parent_concept_id, child_concept_id
HAVING problem = 'unknown_end' OR 0 = count(concept_id_1) FILTER (
    (valid_start_date <= current_date) IS NOT FALSE AND (current_date <= valid_end_date) IS NOT FALSE)
