-- uses: coded_facts, ancestors
-- Each coded fact with every concept that it falls under.
SELECT f.*, a.ancestor FROM coded_facts f JOIN ancestors a ON a.descendant = f.concept_id
