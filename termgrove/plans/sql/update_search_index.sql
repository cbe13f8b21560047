-- uses: index_gaps, node_words
SELECT id, words::INT AS words FROM index_gaps JOIN node_words ON node_key = id
