-- uses: ancestors, links
WITH RECURSIVE routes(concept_id, route) USING KEY (concept_id) AS (
    SELECT concept_id, [concept_id] FROM concept WHERE concept_id NOT IN (SELECT child FROM links)
    UNION ALL
    SELECT l.child, min(list_append(r.route, l.child))
    FROM routes r
    JOIN links l ON l.parent = r.concept_id
    ANTI JOIN recurring.routes seen ON seen.concept_id = l.child
    GROUP BY l.child
),
numbered AS (
    SELECT concept_id, row_number() OVER (ORDER BY coalesce(route, [concept_id])) AS position,
           (SELECT count(DISTINCT condition_occurrence_id) FROM condition_occurrence
            WHERE condition_concept_id = concept_id) AS facts
    FROM concept LEFT JOIN routes USING (concept_id)
),
covered AS (
    SELECT ancestor, position, facts, position - row_number() OVER (PARTITION BY ancestor ORDER BY position) AS run
    FROM ancestors JOIN numbered ON concept_id = descendant
)
SELECT n.concept_id, n.position, min(c.position) AS first_position, max(c.position) AS last_position,
       sum(c.facts)::BIGINT AS facts
FROM covered c JOIN numbered n ON n.concept_id = c.ancestor
GROUP BY n.concept_id, n.position, run
