-- Each account's unbroken spans of cover. A span starts with a term whose previous day is not covered.
-- uses: typed_contracts
WITH terms AS (
    SELECT * FROM typed_contracts WHERE problem IS NULL
), openings AS (
    SELECT DISTINCT group_no, account_no, start_day AS span_start FROM terms t
    WHERE NOT EXISTS (FROM terms e WHERE e.group_no = t.group_no AND e.account_no = t.account_no
                      AND e.start_day < t.start_day AND (e.end_day IS NULL OR e.end_day >= t.start_day - 1))
)
SELECT t.group_no, t.account_no, span_start, CASE WHEN count(end_day) = count(*) THEN max(end_day) END AS span_end,
       count(DISTINCT (contract_class, contract_id)) AS contract_count
FROM terms t ASOF JOIN openings o
  ON o.group_no = t.group_no AND o.account_no = t.account_no AND t.start_day >= o.span_start
GROUP BY ALL
