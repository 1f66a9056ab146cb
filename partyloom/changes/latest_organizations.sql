-- The latest row of each organization.
SELECT cabc AS org_class, iabc AS org_id, nameabc AS org_name, corporatetaxnabc AS tax_id,
       partytypeabc AS type_code, valid_time(lastupdatedateabc) AS updated_at
FROM organizations
WHERE cabc IS NOT NULL AND iabc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cabc, iabc
    ORDER BY updated_at DESC NULLS LAST, org_name DESC NULLS LAST, tax_id DESC NULLS LAST, type_code DESC NULLS LAST
) = 1
