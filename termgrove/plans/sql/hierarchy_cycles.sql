-- uses: cyclic
SELECT c.concept_id, min(there.descendant) AS group_id, count(*) AS group_size,
       c.concept_id IN (SELECT parent FROM links WHERE parent = child) AS has_self_link
FROM cyclic c
JOIN ancestors there ON there.ancestor = c.concept_id
JOIN ancestors back ON back.ancestor = there.descendant AND back.descendant = c.concept_id
GROUP BY c.concept_id
