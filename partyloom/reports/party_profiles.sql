-- One row per party key of the master.
-- uses: party_master
SELECT party_key, max(account_name) AS account_name, max(contact_name) AS contact_name,
       list_sort(list_distinct(list(party_role))) AS party_roles,
       count(DISTINCT group_no) AS group_count, count(DISTINCT (group_no, account_no)) AS account_count,
       account_count - count(DISTINCT (group_no, account_no)) FILTER (group_name IS NOT NULL) AS unnamed_accounts
FROM party_master
WHERE party_key IS NOT NULL
GROUP BY party_key
