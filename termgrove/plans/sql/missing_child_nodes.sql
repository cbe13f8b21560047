-- uses: node_links, links
SELECT s.root_id, l.parent AS parent_concept_id, l.child AS child_concept_id,
       EXISTS (FROM node_links n WHERE n.root_id = s.root_id AND n.child = l.child) AS child_is_shown
FROM (SELECT DISTINCT root_id, child AS concept_id FROM node_links WHERE root_id IS NOT NULL) s
JOIN links l ON l.parent = s.concept_id
WHERE NOT EXISTS (FROM node_links n WHERE n.root_id = s.root_id AND n.parent = l.parent AND n.child = l.child)
