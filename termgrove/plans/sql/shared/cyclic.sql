-- uses: ancestors
-- The concepts that can reach themselves.
SELECT DISTINCT l.parent AS concept_id
FROM links l JOIN ancestors a ON a.ancestor = l.child AND a.descendant = l.parent
