-- The periods in which each version of an organization held.
-- uses: organization_versions
WITH counted AS (
    SELECT * FROM organization_versions
    QUALIFY row_number() OVER (PARTITION BY org_class, org_id, updated_at ORDER BY update_id DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM counted
    WINDOW w AS (PARTITION BY org_class, org_id ORDER BY updated_at NULLS FIRST)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER w
         OR (NOT is_deleted AND (org_name IS DISTINCT FROM lag(org_name) OVER w
                                 OR tax_id IS DISTINCT FROM lag(tax_id) OVER w
                                 OR type_code IS DISTINCT FROM lag(type_code) OVER w))
)
SELECT org_class, org_id, org_name, tax_id, type_code, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY org_class, org_id ORDER BY updated_at NULLS FIRST) AS valid_to
FROM changes
QUALIFY NOT is_deleted
