-- uses: nodes
-- The nodes that either search index lacks or shows out of date.
SELECT n.id, coalesce(t.n, 0) AS token_rows, coalesce(w.n, 0) AS word_rows, indexed_at,
       (indexed_at < content_last_update_datetime) IS TRUE AS is_stale
FROM nodes n
LEFT JOIN (SELECT lower(concept_id) AS id, count(*) AS n, max(updated_at) AS indexed_at
           FROM concept_tokenized_index GROUP BY ALL) t USING (id)
LEFT JOIN (SELECT lower(concept_id) AS id, count(*) AS n FROM concept_forward_index GROUP BY ALL) w USING (id)
WHERE is_stale OR token_rows = 0 OR word_rows = 0
