-- uses: ancestors
SELECT ancestor AS ancestor_concept_id, descendant AS descendant_concept_id, levels AS min_levels FROM ancestors
