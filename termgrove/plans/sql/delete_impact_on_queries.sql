-- uses: doomed
SELECT query_id, count(DISTINCT lower(depends_on)) AS dependencies, count(DISTINCT d.id) AS lost,
       min(request_id) AS first_request_id
FROM query_concept_dependency LEFT JOIN doomed d ON d.id = lower(depends_on)
WHERE query_id IS NOT NULL
GROUP BY query_id HAVING lost > 0
