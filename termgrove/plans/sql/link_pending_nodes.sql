-- uses: parent_choices
SELECT id, parent_id, candidates FROM parent_choices
