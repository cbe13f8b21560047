-- uses: nodes
-- The tree with the parent and child concept that each node's external ids name, if any.
SELECT *,
       try_cast(regexp_extract(external_parent_id, '(?i)^OMOP:(0|-?[1-9][0-9]*):', 1) AS BIGINT) AS parent,
       try_cast(regexp_extract(external_id, '(?i)^OMOP:(0|-?[1-9][0-9]*):', 1) AS BIGINT) AS child
FROM nodes
