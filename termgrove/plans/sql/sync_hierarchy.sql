-- uses: latest_requests, new_nodes, lineage
WITH imported AS (
    SELECT n.*, owner.request_id, lower(rtrim(external_parent_id, ' ')) AS parent_key,
           lower(rtrim(external_id, ' ')) AS own_key,
           n.id IN (SELECT target_id FROM latest_requests) AS is_target
    FROM nodes n
    JOIN (
        SELECT l.id, arg_min(r.request_id, l.distance) AS request_id
        FROM lineage l JOIN latest_requests r ON r.target_id = l.above GROUP BY l.id
    ) owner USING (id)
    WHERE external_parent_id IS NOT NULL
),
existing AS (
    SELECT *, id = min(if(is_target, NULL, id)) OVER (PARTITION BY request_id, parent_key, own_key) AS is_first
    FROM imported
)
SELECT coalesce(e.id, w.node_key) AS node_key, coalesce(e.request_id, w.request_id) AS request_id,
       CASE WHEN e.id IS NULL THEN 'insert'
            WHEN e.is_target THEN 'spare'
            WHEN w.node_key IS NULL THEN 'delete'
            WHEN (e.ui_display_name, e.ui_display_text, e.sql_set_where, e.is_parent)
                 IS DISTINCT FROM (w.ui_display_name, w.ui_display_text, w.sql_set_where, w.is_parent) THEN 'update'
            ELSE 'keep' END AS action,
       if(w.node_key IS NULL, e.external_id, w.external_id) AS external_id,
       if(w.node_key IS NULL, e.ui_display_name, w.ui_display_name) AS ui_display_name,
       if(w.node_key IS NULL, e.is_parent, w.is_parent) AS is_parent
FROM (SELECT * FROM new_nodes WHERE request_id IN (SELECT request_id FROM latest_requests)) w
FULL JOIN existing e
  ON e.request_id = w.request_id
 AND e.parent_key = lower(rtrim(w.external_parent_id, ' '))
 AND if(e.is_first, e.own_key, NULL) = lower(rtrim(w.external_id, ' '))
