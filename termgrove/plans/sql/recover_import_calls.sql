-- uses: nodes
WITH imported AS (
    SELECT * FROM nodes WHERE external_parent_id IS NOT NULL AND root_id IS NOT NULL AND add_datetime IS NOT NULL
),
entries AS (
    SELECT *, count(*) OVER (PARTITION BY root_id, add_datetime) AS entry_count
    FROM (
        SELECT root_id, add_datetime, lower(rtrim(external_parent_id, ' ')) AS entry FROM imported
        EXCEPT
        SELECT root_id, add_datetime, lower(rtrim(external_id, ' ')) FROM imported
    )
),
targets AS (
    SELECT e.root_id, e.add_datetime, n.id AS target_id, e.entry,
           (SELECT count(*) FROM imported i
            WHERE i.root_id = e.root_id AND i.add_datetime = e.add_datetime AND i.parent_id = n.id) AS votes
    FROM entries e JOIN nodes n ON n.root_id = e.root_id AND lower(rtrim(n.external_id, ' ')) = e.entry
    WHERE n.add_datetime IS DISTINCT FROM e.add_datetime AND (entry_count = 1 OR n.external_parent_id IS NULL)
),
best AS (
    SELECT * FROM targets
    QUALIFY row_number() OVER (PARTITION BY root_id, add_datetime ORDER BY votes DESC, target_id) = 1
),
commonest AS (
    SELECT root_id, add_datetime, kind, found
    FROM (
        SELECT root_id, add_datetime, 'prefix' AS kind,
               left(ui_display_text, length(ui_display_text) - length(ui_display_name)) AS found
        FROM imported WHERE ends_with(ui_display_text, ui_display_name)
        UNION ALL
        SELECT root_id, add_datetime, 'column', regexp_extract(sql_set_where, '@\.([A-Za-z0-9_]*)', 1) AS found
        FROM imported WHERE found <> ''
    )
    GROUP BY root_id, add_datetime, kind, found
    QUALIFY row_number() OVER (PARTITION BY root_id, add_datetime, kind ORDER BY count(*) DESC, found) = 1
)
SELECT root_id, add_datetime, runs.nodes, target_id, concept_id AS root_concept_id,
       p.found AS display_prefix, c.found AS concept_id_column
FROM (SELECT root_id, add_datetime, count(*) AS nodes FROM imported GROUP BY ALL) runs
LEFT JOIN best USING (root_id, add_datetime)
LEFT JOIN (SELECT * FROM commonest WHERE kind = 'prefix') p USING (root_id, add_datetime)
LEFT JOIN (SELECT * FROM commonest WHERE kind = 'column') c USING (root_id, add_datetime)
LEFT JOIN concept ON regexp_extract(entry, '^omop:([^:]*):', 1) = concept_id::TEXT
