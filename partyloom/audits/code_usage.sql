-- Each code in each of its uses, with its rows and its definitions.
SELECT code_use, code, count(*) AS row_count,
       (SELECT count(*) FROM domain_codes WHERE iabc = code) AS definitions,
       (SELECT min(nameabc) FROM domain_codes WHERE iabc = code) AS label
FROM (
    SELECT 'party_type' AS code_use, partytypeabc AS code FROM organizations
    UNION ALL SELECT 'party_role', roleabc FROM party_roles
    UNION ALL SELECT 'status', contractstatuabc FROM contract_stubs
)
GROUP BY code_use, code
