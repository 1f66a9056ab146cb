-- Keys that several rows hold, with their numbers of rows and of different rows.
SELECT * FROM (
    SELECT 'organizations' AS table_name, cabc AS key_1, iabc AS key_2,
           count(*) AS row_count, count(DISTINCT t) AS versions
    FROM organizations t GROUP BY ALL
    UNION ALL
    SELECT 'contract_stubs', cabc, iabc, count(*), count(DISTINCT t) FROM contract_stubs t GROUP BY ALL
    UNION ALL
    SELECT 'domain_codes', iabc, '', count(*), count(DISTINCT t) FROM domain_codes t GROUP BY ALL
    UNION ALL
    SELECT 'group_lookup', trim(group_noabc, ' '), trim(acct_noabc, ' '), count(*), count(DISTINCT t)
    FROM group_lookup t GROUP BY ALL
    UNION ALL
    SELECT 'master_orgs', trim(org_nmabc, ' '), '', count(*), count(DISTINCT t)
    FROM master_orgs t WHERE org_stusabc = 'ACTIVE' GROUP BY ALL
)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL AND row_count > 1
