-- uses: cyclic
WITH RECURSIVE below_tops AS (
    SELECT * FROM ancestors WHERE ancestor IN (SELECT parent FROM links EXCEPT SELECT child FROM links)
),
unbounded AS (
    SELECT DISTINCT b.ancestor, a.descendant
    FROM below_tops b JOIN cyclic c ON c.concept_id = b.descendant JOIN ancestors a ON a.ancestor = c.concept_id
),
walks(ancestor, descendant, depth, paths) AS (
    SELECT ancestor, descendant, 0, 1::DOUBLE FROM below_tops WHERE levels = 0
    UNION ALL
    SELECT w.ancestor, l.child, w.depth + 1, sum(w.paths)
    FROM walks w
    JOIN links l ON l.parent = w.descendant
    ANTI JOIN unbounded u ON u.ancestor = w.ancestor AND u.descendant = l.child
    GROUP BY ALL
)
SELECT ancestor AS top_concept_id, descendant AS concept_id, levels AS min_depth,
       max(depth) AS max_depth, sum(paths) AS paths
FROM below_tops LEFT JOIN walks USING (ancestor, descendant)
GROUP BY ALL
