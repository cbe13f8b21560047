-- uses: nodes
-- Each node with every id above it, existing or not, and the fewest steps to that id.
WITH RECURSIVE up(id, above, distance) USING KEY (id, above) AS (
    SELECT id, parent_id, 1 FROM nodes WHERE parent_id IS NOT NULL
    UNION ALL
    SELECT u.id, n.parent_id, u.distance + 1
    FROM up u
    JOIN nodes n ON n.id = u.above AND n.parent_id IS NOT NULL
    ANTI JOIN recurring.up seen ON seen.id = u.id AND seen.above = n.parent_id
)
SELECT * FROM up
