-- uses: new_nodes
SELECT request_id, count(*) AS nodes, count(DISTINCT child) AS concepts,
       count(*) FILTER (is_parent) AS parent_nodes,
       count(DISTINCT child) FILTER (parents > 1) AS shared_concepts,
       count(*) FILTER (NOT regexp_matches(concept_name, '[0-9A-Za-z]')) AS code_labelled_nodes,
       levels
FROM (SELECT *, count(*) OVER (PARTITION BY request_id, child) AS parents FROM new_nodes)
JOIN concept ON concept_id = child
JOIN verdicts USING (request_id)
GROUP BY request_id, levels
