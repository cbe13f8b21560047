-- The concepts that pass both allow lists of each import request.
SELECT r.request_id, c.concept_id
FROM import_request r, concept c
WHERE (rtrim(coalesce(r.domains, ''), ' ') IN ('%', '*', '')
       OR list_contains([trim(t, ' ') FOR t IN string_split(lower(r.domains), ',')],
                        lower(rtrim(c.domain_id, ' '))))
  AND (rtrim(coalesce(r.classes, ''), ' ') IN ('%', '*', '')
       OR list_contains([trim(t, ' ') FOR t IN string_split(lower(r.classes), ',')],
                        lower(rtrim(c.concept_class_id, ' '))))
