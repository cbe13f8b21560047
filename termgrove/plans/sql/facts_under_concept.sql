-- uses: facts_under
SELECT DISTINCT r.root_concept_id, r.concept_id_column, f.condition_occurrence_id, f.person_id, f.concept_id
FROM import_request r JOIN facts_under f ON f.ancestor = r.root_concept_id AND f.fact_column = r.concept_id_column
