-- uses: links
-- The pairs that one or more links connect, on the last day of 2023 and of 2024.
WITH RECURSIVE in_force AS (
    SELECT DISTINCT day, parent, child
    FROM concept_relationship
    JOIN links ON parent = concept_id_1 AND child = concept_id_2
    JOIN (VALUES (DATE '2023-12-31'), (DATE '2024-12-31')) days(day)
      ON (valid_start_date <= day) IS NOT FALSE AND (day <= valid_end_date) IS NOT FALSE
    WHERE lower(rtrim(relationship_id, ' ')) = 'subsumes'
),
found(day, ancestor, descendant, levels) USING KEY (day, ancestor, descendant) AS (
    SELECT day, parent, child, 1 FROM in_force
    UNION ALL
    SELECT DISTINCT f.day, f.ancestor, l.child, f.levels + 1
    FROM found f
    JOIN in_force l ON l.day = f.day AND l.parent = f.descendant
    ANTI JOIN recurring.found seen ON seen.day = f.day AND seen.ancestor = f.ancestor AND seen.descendant = l.child
)
SELECT * FROM found WHERE ancestor <> descendant
