-- Each reject once per lookup row of its group.
-- uses: enriched_parties, prepared_lookup
SELECT p.* FROM enriched_parties p JOIN prepared_lookup ON group_no = group_noabc WHERE group_name IS NULL
