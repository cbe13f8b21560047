-- same as: expand_stored_links
