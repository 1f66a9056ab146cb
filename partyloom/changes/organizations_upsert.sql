-- The winning version of each organization, unless it is a delete.
-- uses: organization_versions
SELECT * EXCLUDE (is_deleted) FROM organization_versions
QUALIFY row_number() OVER (
    PARTITION BY org_class, org_id ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST
) = 1 AND NOT is_deleted
