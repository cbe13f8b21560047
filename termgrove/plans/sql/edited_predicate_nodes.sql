-- uses: node_links
SELECT id, child AS concept_id,
       CASE WHEN sql_set_where IS NULL THEN 'removed'
            WHEN named IS NULL THEN 'hand_written'
            ELSE 'other_concept' END AS edit,
       (SELECT count(DISTINCT query_id) FROM query_concept_dependency WHERE lower(depends_on) = id) AS saved_queries
FROM (
    SELECT *, try_cast(regexp_extract(
        sql_set_where,
        '^EXISTS \(SELECT 1 FROM concept_ancestor ca WHERE ca\.descendant_concept_id = @\.[A-Za-z_][A-Za-z0-9_]* '
        || 'AND ca\.ancestor_concept_id = (-?[0-9]+)\)$', 1) AS BIGINT) AS named
    FROM node_links
)
WHERE parent IS NOT NULL AND child IS NOT NULL AND named IS DISTINCT FROM child
