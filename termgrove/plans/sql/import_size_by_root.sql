-- uses: ancestors
SELECT ancestor AS concept_id, count(child) FILTER (levels = 0) AS children,
       count(DISTINCT descendant) - 1 AS descendants, count(child) AS nodes
FROM ancestors LEFT JOIN links ON parent = descendant
GROUP BY ancestor
