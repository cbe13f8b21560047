-- uses: new_nodes
SELECT n.request_id,
       row_number() OVER (
           PARTITION BY n.request_id
           ORDER BY lower(rtrim(p.concept_name, ' ')), n.parent, lower(rtrim(c.concept_name, ' ')), n.child) AS row_id,
       row_id // (r.batch_size + 1) AS batch,
       n.parent AS parent_concept_id, p.concept_name AS parent_concept_name, p.concept_code AS parent_concept_code,
       n.child AS child_concept_id, c.concept_name AS child_concept_name, c.concept_code AS child_concept_code
FROM new_nodes n
JOIN verdicts r USING (request_id)
JOIN concept p ON p.concept_id = n.parent
JOIN concept c ON c.concept_id = n.child
