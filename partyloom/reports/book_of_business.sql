-- Parties, groups and accounts in force, by office and segment, with subtotals.
-- uses: party_master_corrected
SELECT CASE grouping(benefit_office, market_segment) WHEN 0 THEN 'segment' WHEN 1 THEN 'office' ELSE 'all' END
           AS total_level,
       benefit_office, market_segment, count(DISTINCT party_key) AS party_count,
       count(DISTINCT group_no) AS group_count, count(DISTINCT (group_no, account_no)) AS account_count
FROM party_master_corrected
WHERE status = 'In Force'
GROUP BY ROLLUP (benefit_office, market_segment)
HAVING count(*) > 0
