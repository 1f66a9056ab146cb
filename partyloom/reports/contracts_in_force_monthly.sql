-- Contracts and groups in force on the first of each month, by market segment.
-- uses: typed_contracts
SELECT month_start::DATE AS month_start, market_segment,
       count(DISTINCT (contract_class, contract_id)) AS contract_count, count(DISTINCT group_no) AS group_count
FROM typed_contracts
LEFT JOIN (
    SELECT trim(group_noabc, ' ') AS group_no, trim(acct_noabc, ' ') AS account_no, min(mkt_segmntabc) AS market_segment
    FROM group_lookup
    GROUP BY ALL
) USING (group_no, account_no)
JOIN generate_series(DATE '2010-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) months(month_start)
  ON month_start >= start_day AND month_start <= coalesce(end_day, DATE '9999-12-31')
WHERE problem IS NULL
GROUP BY ALL
