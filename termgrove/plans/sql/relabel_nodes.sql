-- uses: node_concepts
SELECT id, concept_id, ui_display_name AS old_name,
       if(regexp_matches(concept_name, '[0-9A-Za-z]'), concept_name, concept_code) AS new_name,
       if(ends_with(ui_display_text, old_name),
          substr(ui_display_text, 1, length(ui_display_text) - length(old_name)) || new_name,
          ui_display_text) AS new_text
FROM nodes JOIN node_concepts USING (id) JOIN concept USING (concept_id)
WHERE external_parent_id IS NOT NULL AND new_name IS NOT NULL AND new_name IS DISTINCT FROM old_name
