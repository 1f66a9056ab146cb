-- Lookup entries that agree with an unmatched reference but for blanks, ASCII case and leading zeros.
WITH entries AS (
    SELECT DISTINCT trim(group_noabc, ' ') AS group_no, trim(acct_noabc, ' ') AS account_no FROM group_lookup
), misses AS (
    SELECT referencenumbabc AS reference_no, count(*) AS stub_rows,
           group_of(referencenumbabc) AS named_group, account_of(referencenumbabc) AS named_account
    FROM contract_stubs
    WHERE NOT EXISTS (FROM entries WHERE group_no = group_of(referencenumbabc)
                                     AND account_no = account_of(referencenumbabc))
    GROUP BY referencenumbabc
)
SELECT reference_no, group_no, account_no, count(*) OVER (PARTITION BY reference_no) AS candidates, stub_rows
FROM misses JOIN entries
  ON ltrim(regexp_replace(ascii_upper(named_group), '[ \t]', '', 'g'), '0')
     = ltrim(regexp_replace(ascii_upper(group_no), '[ \t]', '', 'g'), '0')
 AND ltrim(regexp_replace(ascii_upper(named_account), '[ \t]', '', 'g'), '0')
     = ltrim(regexp_replace(ascii_upper(account_no), '[ \t]', '', 'g'), '0')
