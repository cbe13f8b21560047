-- uses: browsable, lineage
SELECT id, top_id, row_number() OVER (PARTITION BY top_id ORDER BY places) AS position,
       position + coalesce(descendants, 0) AS last_position
FROM browsable LEFT JOIN (SELECT above AS id, count(*) AS descendants FROM lineage GROUP BY above) USING (id)
