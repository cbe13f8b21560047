-- uses: refreshed_requests, new_nodes
SELECT node_key, request_id, root_id, external_id, external_parent_id, is_parent, ui_display_name
FROM new_nodes WHERE request_id IN (SELECT request_id FROM refreshed_requests)
UNION ALL
SELECT n.id, NULL, n.root_id, coalesce(r.stamp, n.external_id), n.external_parent_id,
       if(r.request_id IS NULL, n.is_parent, true), n.ui_display_name
FROM nodes n LEFT JOIN refreshed_requests r ON r.target_id = n.id
WHERE n.id NOT IN (SELECT id FROM cleared)
