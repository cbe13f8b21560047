-- uses: facts_under
SELECT ancestor AS concept_id, date_trunc('month', condition_start_datetime)::DATE AS start_month, count(*) AS facts
FROM facts_under WHERE fact_column = 'condition_concept_id' AND condition_start_datetime IS NOT NULL
GROUP BY 1, 2
