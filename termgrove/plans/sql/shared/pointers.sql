-- Every value, null or not, through which a catalog row is removed with a node.
SELECT 'concept_tree' AS table_name, lower(id) AS row_id, 'id' AS column_name, lower(id) AS id FROM concept_tree
UNION ALL SELECT 'panel_filter', row_key::TEXT, 'concept_id', lower(concept_id) FROM panel_filter
UNION ALL SELECT 'query_concept_dependency', row_key::TEXT, 'depends_on', lower(depends_on)
          FROM query_concept_dependency
UNION ALL SELECT 'concept_constraint', row_key::TEXT, 'concept_id', lower(concept_id) FROM concept_constraint
UNION ALL SELECT 'concept_specialization_group', row_key::TEXT, 'concept_id', lower(concept_id)
          FROM concept_specialization_group
UNION ALL SELECT 'concept_tokenized_index', row_key::TEXT, 'concept_id', lower(concept_id)
          FROM concept_tokenized_index
UNION ALL SELECT 'concept_forward_index', row_key::TEXT, 'concept_id', lower(concept_id) FROM concept_forward_index
UNION ALL SELECT 'concept_forward_index', row_key::TEXT, 'root_id', lower(root_id) FROM concept_forward_index
