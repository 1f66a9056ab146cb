-- The parties after the exact lookup.
-- uses: enriched_parties_by_organization
SELECT * EXCLUDE (org_class, org_id) FROM enriched_parties_by_organization
