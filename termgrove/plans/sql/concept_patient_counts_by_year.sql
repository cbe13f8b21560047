-- uses: facts_under
SELECT ancestor AS concept_id, start_year, count(*) AS facts, count(DISTINCT person_id) AS patients,
       count(DISTINCT person_id) FILTER (start_year = first_year) AS new_patients
FROM (
    SELECT ancestor, person_id, year(condition_start_datetime)::INT AS start_year,
           min(start_year) OVER (PARTITION BY ancestor, person_id) AS first_year
    FROM facts_under WHERE fact_column = 'condition_concept_id' AND condition_start_datetime IS NOT NULL
)
GROUP BY ancestor, start_year
