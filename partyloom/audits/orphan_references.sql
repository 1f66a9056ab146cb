-- Pairs that roles and contacts refer to but that the export lacks.
WITH referring AS (
    SELECT 'role_org' AS link, c_ocprty_contractrolesabc AS ref_class, i_ocprty_contractrolesabc AS ref_id
    FROM party_roles
    UNION ALL SELECT 'role_contract', c_occtrstb_contractrolesabc, i_occtrstb_contractrolesabc FROM party_roles
    UNION ALL SELECT 'contact_org', c_ocprty_pointsofcontaabc, i_ocprty_pointsofcontaabc FROM contacts
), targets AS (
    SELECT unnest(['role_org', 'contact_org']) AS target_of, cabc, iabc FROM organizations
    UNION ALL SELECT 'role_contract', cabc, iabc FROM contract_stubs
)
SELECT link, ref_class, ref_id, count(*) AS row_count,
       EXISTS (FROM targets WHERE target_of = link AND iabc = ref_id) AS id_elsewhere
FROM referring
WHERE NOT EXISTS (FROM targets WHERE target_of = link AND cabc = ref_class AND iabc = ref_id)
GROUP BY link, ref_class, ref_id
