-- The lookup rows whose business unit is active.
SELECT group_noabc AS group_no, acct_noabc AS account_no, curr_cdabc AS unit_name
FROM group_lookup
WHERE trim(curr_cdabc, ' ') IN (SELECT trim(org_nmabc, ' ') FROM master_orgs WHERE org_stusabc = 'ACTIVE')
