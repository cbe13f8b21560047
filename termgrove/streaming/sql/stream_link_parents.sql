-- uses: parent_choices
SELECT id, parent_id FROM parent_choices
