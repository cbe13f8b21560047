-- uses: browsable
SELECT id, top_id, depth, breadcrumb FROM browsable
