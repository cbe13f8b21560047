-- uses: reached_links, flaws
SELECT request_id, parent AS parent_concept_id, child AS child_concept_id, 'parent_' || problem AS problem
FROM reached_links JOIN flaws ON concept_id = parent
UNION ALL
SELECT request_id, parent, child, 'child_' || problem FROM reached_links JOIN flaws ON concept_id = child
