-- The enriched parties that have no group name.
-- uses: enriched_parties
SELECT * FROM enriched_parties WHERE group_name IS NULL
