-- uses: links
WITH RECURSIVE neighbours AS (
    SELECT parent AS a, child AS b FROM links UNION SELECT child, parent FROM links
),
lowest(concept_id, component_id) USING KEY (concept_id) AS (
    SELECT concept_id, concept_id FROM concept
    UNION ALL
    SELECT n.b, min(l.component_id)
    FROM lowest l
    JOIN neighbours n ON n.a = l.concept_id
    JOIN recurring.lowest known ON known.concept_id = n.b AND known.component_id > l.component_id
    GROUP BY n.b
)
SELECT concept_id, component_id, count(*) OVER component AS component_size,
       count(*) FILTER (child IS NULL) OVER component AS top_concepts
FROM lowest LEFT JOIN (SELECT DISTINCT child FROM links) ON child = concept_id
WINDOW component AS (PARTITION BY component_id)
