-- uses: nodes
SELECT n.id, n.parent_id,
       CASE WHEN lower(rtrim(p.external_id, ' ')) IS DISTINCT FROM lower(rtrim(n.external_parent_id, ' '))
                 THEN 'wrong_concept'
            WHEN p.root_id <> n.root_id THEN 'other_root'
            WHEN p.external_parent_id IS NOT NULL AND p.add_datetime <> n.add_datetime THEN 'other_import' END AS problem
FROM nodes n JOIN nodes p ON p.id = n.parent_id
WHERE n.external_parent_id IS NOT NULL AND problem IS NOT NULL
