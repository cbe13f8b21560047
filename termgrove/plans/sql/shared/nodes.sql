-- The tree with lower-case GUIDs.
SELECT * REPLACE (lower(id) AS id, lower(parent_id) AS parent_id, lower(root_id) AS root_id)
FROM concept_tree
