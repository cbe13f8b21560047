-- uses: nodes, new_nodes
-- The number of search words of each given node, by id, and of each new node, by its key.
SELECT node_key, list_filter(
    [len(list_distinct(regexp_extract_all(lower(text), '[\pL\pM\pN]+')))
     FOR text IN [ui_display_name, ui_display_text, regexp_extract(external_id, '(?is)^omop:(0|-?[1-9][0-9]*):(.*)', 2)]],
    lambda found: found > 0)[1] AS words
FROM (
    SELECT id AS node_key, ui_display_name, ui_display_text, external_id FROM nodes
    UNION ALL
    SELECT node_key, ui_display_name, ui_display_text, external_id FROM new_nodes
)
WHERE words IS NOT NULL
