-- The lookup's keys with and without the spaces around them.
SELECT group_noabc AS exported_group_no, acct_noabc AS exported_account_no,
       trim(group_noabc, ' ') AS group_no, trim(acct_noabc, ' ') AS account_no
FROM group_lookup
