-- uses: cyclic
SELECT l.parent AS parent_concept_id, l.child AS child_concept_id,
       rest.levels + 1 AS detour_levels, first_step.child AS via_concept_id
FROM links l
JOIN ancestors rest ON rest.descendant = l.child AND rest.levels > 0
JOIN links first_step ON first_step.parent = l.parent AND first_step.child = rest.ancestor
WHERE l.parent NOT IN (SELECT concept_id FROM cyclic)
QUALIFY row_number() OVER (PARTITION BY l.parent, l.child ORDER BY rest.levels, first_step.child) = 1
