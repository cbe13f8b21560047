-- uses: ancestors, links
SELECT ancestor AS concept_id, count(child) AS links
FROM ancestors LEFT JOIN links ON parent = descendant
GROUP BY ancestor
