-- Each organization's party key.
-- uses: organization_id_numbers
SELECT org_class, org_id,
       CASE WHEN org_id IS NULL THEN '' WHEN id_number > 0 THEN concat_ws('~', org_class, org_id) END AS party_key
FROM organization_id_numbers
