"""Reference SQL for selected corpus queries, used to validate their results on a single machine with DuckDB."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), shared AS (
    SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (shared.content IS NULL), '') AS text,
           count(shared.content) AS lines_removed
    FROM lines LEFT JOIN shared ON lines.content = shared.content
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, CAST(coalesce(lines_removed, 0) AS INTEGER) AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

URL_VERDICTS = """
WITH rules (host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC, length(rules.host) DESC
) = 1
"""

_ASSIGN_CLUSTERS_CTE = """
assigned{step} AS MATERIALIZED (
    SELECT vec_id, x, cluster, list_sum([(x[i] - centroid[i]) * (x[i] - centroid[i]) FOR i IN range(1, 65)]) AS distance
    FROM kept, centroids{step}
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS_CTE = """
centroids{following} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids{step} LEFT JOIN (
        SELECT cluster, list(CAST((total - (total % size + size) % size) // size AS BIGINT) ORDER BY i) AS moved
        FROM (SELECT cluster, i, sum(x[i]) AS total, count(*) AS size
              FROM assigned{step}, range(1, 65) t(i) GROUP BY ALL)
        GROUP BY cluster
    ) USING (cluster)
)"""

EMBEDDING_CLUSTERS = f"""
WITH kept AS MATERIALIZED (
    SELECT vec_id, [CAST(floor(1024 * CAST(c AS DOUBLE)) AS BIGINT) FOR c IN embedding] AS x,
           row_number() OVER (ORDER BY sha256('3:' || vec_id), embedding) AS place
    FROM embeddings
    WHERE len(embedding) = 64 AND len([c FOR c IN embedding IF isfinite(c)]) = 64
), centroids0 AS MATERIALIZED (
    SELECT CAST(place - 1 AS INTEGER) AS cluster, x AS centroid FROM kept WHERE place <= 8
), {",".join(f"{_ASSIGN_CLUSTERS_CTE},{_UPDATE_CENTROIDS_CTE}".format(step=step, following=step + 1) for step in range(10))},
{_ASSIGN_CLUSTERS_CTE.format(step=10)}
SELECT vec_id, cluster, CAST(distance AS BIGINT) AS distance,
       CAST(sum(distance) OVER (PARTITION BY cluster) AS BIGINT) AS cluster_inertia,
       CAST(sum(distance) OVER () AS BIGINT) AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned10 JOIN centroids10 USING (cluster)
"""
