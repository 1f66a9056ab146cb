-- Lookup keys that no contract reference names.
SELECT *, EXISTS (FROM contract_stubs WHERE group_of(referencenumbabc) = group_no) AS group_in_use
FROM (
    SELECT trim(group_noabc, ' ') AS group_no, trim(acct_noabc, ' ') AS account_no, count(*) AS lookup_rows
    FROM group_lookup
    GROUP BY ALL
)
WHERE NOT EXISTS (FROM contract_stubs
                  WHERE group_of(referencenumbabc) = group_no AND account_of(referencenumbabc) = account_no)
