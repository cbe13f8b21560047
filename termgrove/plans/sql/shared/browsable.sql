-- uses: nodes
-- The top nodes and all nodes below them, with what is known of the path to each.
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY lower(rtrim(ui_display_name, ' ')) NULLS LAST, id) AS place
    FROM nodes
),
down(id, top_id, depth, breadcrumb, places) AS (
    SELECT id, id, 0, coalesce(ui_display_name, ''), [place]
    FROM ranked WHERE parent_id IS NULL AND external_parent_id IS NULL
    UNION ALL
    SELECT n.id, d.top_id, d.depth + 1, d.breadcrumb || ' > ' || coalesce(n.ui_display_name, ''), d.places || [n.place]
    FROM down d JOIN ranked n ON n.parent_id = d.id
)
SELECT * FROM down
