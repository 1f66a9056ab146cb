-- Matched parties and recovered rejects, with the pair of their organization.
-- uses: enriched_parties_by_organization, prepared_lookup
SELECT * FROM enriched_parties_by_organization WHERE group_name IS NOT NULL
UNION ALL
SELECT p.* FROM enriched_parties_by_organization p JOIN prepared_lookup ON group_no = group_noabc
WHERE group_name IS NULL
