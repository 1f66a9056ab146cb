-- The lookup with trimmed keys, once per active business unit of its name.
SELECT trim(group_noabc, ' ') AS group_noabc, trim(acct_noabc, ' ') AS acct_noabc, group_nmabc, curr_cdabc,
       mkt_segmntabc, situs_stabc, bocabc, acct_mgrabc, acct_exec_nmabc, sales_cdabc, rating_stabc, bill_stabc,
       no_of_lvsabc, srcabc, org_seq_idabc, prty_fed_idabc, prty_sic_cdabc, prty_sic_cd_descabc,
       prty_sls_cdabc, prty_sls_rep_nmabc
FROM group_lookup
LEFT JOIN master_orgs ON trim(curr_cdabc, ' ') = trim(org_nmabc, ' ') AND org_stusabc = 'ACTIVE'
