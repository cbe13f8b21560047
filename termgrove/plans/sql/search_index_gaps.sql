-- uses: index_gaps
SELECT id, token_rows, word_rows, indexed_at, is_stale FROM index_gaps
