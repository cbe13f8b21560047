-- uses: facts_under
SELECT ancestor AS root_concept_id, person_id, condition_start_datetime AS entered_at, condition_occurrence_id
FROM facts_under
WHERE fact_column = 'condition_concept_id' AND person_id IS NOT NULL AND condition_start_datetime IS NOT NULL
  AND ancestor IN (SELECT root_concept_id FROM import_request)
QUALIFY row_number() OVER (PARTITION BY ancestor, person_id ORDER BY entered_at, condition_occurrence_id) = 1
