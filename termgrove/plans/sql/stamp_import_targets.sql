-- uses: latest_requests
SELECT n.id, r.request_id, coalesce(r.stamp, n.external_id) AS external_id,
       if(r.request_id IS NULL, n.is_parent, true) AS is_parent, n.content_last_update_datetime
FROM nodes n LEFT JOIN latest_requests r ON r.target_id = n.id
