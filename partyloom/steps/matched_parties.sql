-- The enriched parties that have a group name.
-- uses: enriched_parties
SELECT * FROM enriched_parties WHERE group_name IS NOT NULL
