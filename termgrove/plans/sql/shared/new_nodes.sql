-- uses: verdicts
-- The nodes that the valid import requests add, without their ids.
SELECT l.*,
       l.request_id || ':' || l.parent || ':' || l.child AS node_key,
       'OMOP:' || l.parent || ':' || p.concept_code AS external_parent_id,
       'OMOP:' || l.child || ':' || c.concept_code AS external_id,
       t.root_id,
       EXISTS (SELECT 1 FROM reached_links n WHERE n.request_id = l.request_id AND n.parent = l.child) AS is_parent,
       t.sql_set_id,
       format('EXISTS (SELECT 1 FROM concept_ancestor ca WHERE ca.descendant_concept_id = @.{} AND ca.ancestor_concept_id = {})',
              r.concept_id_column, l.child) AS sql_set_where,
       if(regexp_matches(c.concept_name, '[0-9A-Za-z]'), c.concept_name, c.concept_code) AS label,
       label AS ui_display_name,
       r.display_prefix || label AS ui_display_text
FROM reached_links l
JOIN verdicts r ON r.request_id = l.request_id AND r.status = 'ok'
JOIN nodes t ON t.id = r.target_id
JOIN concept p ON p.concept_id = l.parent
JOIN concept c ON c.concept_id = l.child
