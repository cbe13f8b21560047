-- uses: browsable
SELECT id, n.root_id AS old_root_id, top_id AS root_id
FROM nodes n JOIN browsable USING (id) WHERE n.root_id IS DISTINCT FROM top_id
