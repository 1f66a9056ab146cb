-- The parties without a group name, and why they have none.
-- uses: enriched_parties, prepared_lookup
SELECT *, CASE WHEN EXISTS (FROM prepared_lookup WHERE group_noabc = group_no AND acct_noabc = account_no)
                   THEN 'unnamed_entry'
               WHEN EXISTS (FROM prepared_lookup WHERE group_noabc = group_no) THEN 'unknown_account'
               ELSE 'unknown_group' END AS reason
FROM enriched_parties
WHERE group_name IS NULL
