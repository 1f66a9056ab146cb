-- Lookup keys and attributes with several different values.
SELECT trim(group_noabc, ' ') AS group_no, trim(acct_noabc, ' ') AS account_no, attribute,
       count(DISTINCT cell) AS value_count, min(cell) AS least_value, max(cell) AS greatest_value
FROM group_lookup UNPIVOT (cell FOR attribute IN (group_nmabc, mkt_segmntabc, bocabc, bill_stabc, rating_stabc))
WHERE group_noabc IS NOT NULL AND acct_noabc IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
