-- uses: nodes, pointers
SELECT d.*,
       (SELECT count(*) FROM nodes c WHERE c.parent_id = d.id) AS children,
       (SELECT count(*) FROM pointers p WHERE p.id = d.id AND column_name IN ('concept_id', 'depends_on')) AS dependent_rows
FROM (
    SELECT id, first_value(id) OVER (
        PARTITION BY root_id, lower(rtrim(external_parent_id, ' ')), lower(rtrim(external_id, ' '))
        ORDER BY add_datetime NULLS LAST, id) AS kept_id
    FROM nodes WHERE root_id IS NOT NULL AND external_parent_id IS NOT NULL AND external_id IS NOT NULL
) d
WHERE id <> kept_id
