-- The latest exported row and the usable updates of each organization.
-- uses: latest_organizations
SELECT *, NULL::BIGINT AS update_id, false AS is_deleted FROM latest_organizations
UNION ALL
SELECT cabc, iabc, nameabc, corporatetaxnabc, partytypeabc, valid_time(lastupdatedateabc), update_id, change_kind = 'D'
FROM organization_updates
WHERE cabc IS NOT NULL AND iabc IS NOT NULL AND valid_time(lastupdatedateabc) IS NOT NULL
