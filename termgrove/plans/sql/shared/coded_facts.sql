-- Each distinct fact, once for each of its two concept columns.
SELECT condition_occurrence_id, person_id, condition_start_datetime,
       'condition_concept_id' AS fact_column, condition_concept_id AS concept_id
FROM condition_occurrence
UNION
SELECT condition_occurrence_id, person_id, condition_start_datetime,
       'condition_source_concept_id', condition_source_concept_id
FROM condition_occurrence
