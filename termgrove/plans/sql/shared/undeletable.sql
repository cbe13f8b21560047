-- uses: lineage
-- The ids below which a delete is refused.
SELECT DISTINCT above AS id FROM lineage WHERE above = id OR distance > 101
