-- uses: new_nodes, ancestors, coded_facts
WITH left_out AS (
    SELECT request_id, descendant AS concept_id FROM new_nodes JOIN ancestors ON ancestor = child
    EXCEPT
    SELECT request_id, child FROM new_nodes
)
SELECT request_id, concept_id, count(*) AS facts, count(DISTINCT person_id) AS patients
FROM left_out JOIN import_request USING (request_id) JOIN coded_facts USING (concept_id)
WHERE fact_column = concept_id_column
GROUP BY ALL
