-- Each reason why a concept cannot be imported.
SELECT concept_id, 'name_null' AS problem FROM concept WHERE concept_name IS NULL
UNION ALL SELECT concept_id, 'code_null' FROM concept WHERE concept_code IS NULL
UNION ALL SELECT concept_id, 'name_too_long' FROM concept WHERE length(concept_name) > 255
UNION ALL SELECT concept_id, 'code_too_long' FROM concept WHERE length(concept_code) > 50
