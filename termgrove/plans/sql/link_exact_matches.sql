-- uses: nodes
SELECT p.id, c.id AS parent_id, count(c.id) OVER (PARTITION BY p.id) AS candidates
FROM (SELECT * FROM nodes WHERE parent_id IS NULL AND external_parent_id IS NOT NULL) p
LEFT JOIN nodes c ON rtrim(c.external_id, ' ') = rtrim(p.external_parent_id, ' ') AND c.id <> p.id
QUALIFY 1 = row_number() OVER (
    PARTITION BY p.id
    ORDER BY (c.add_datetime = p.add_datetime) IS TRUE DESC, (c.root_id = p.root_id) IS TRUE DESC, c.id)
